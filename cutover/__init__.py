"""cutover: audit a core-banking data migration with Spark.

The library splits a merged target table by the system each row came from,
re-derives the rows the migration should have produced by applying the
migration rules to the legacy tables, and reconciles expected against actual
rows by key and by column. Every operator is a lazy DataFrame transformation
built from Spark's own functions; only the writers in ``cutover.sources.sinks``
and the job runners in ``cutover.plans`` run actions.

Main entry points:

* ``TableSet``: the migration's tables, read by name from a folder;
* ``CodeMaps``: validated one-hop code maps;
* ``Reconciliation``: completeness and column-exception reports;
* ``cutover.plans.queries``: every job as a function of ``(spark, folder)``;
* ``cutover.plans.audit``: the staged end-to-end audit jobs.
"""

from cutover.operators.lookup import CodeMapConflict, CodeMaps
from cutover.operators.reconcile import Reconciliation
from cutover.sources.tables import TableSet

__all__ = ["CodeMapConflict", "CodeMaps", "Reconciliation", "TableSet"]

__version__ = "0.1.0"
