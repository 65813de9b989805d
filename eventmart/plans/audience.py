"""Daily audience summaries in a warehouse, and the sizes that they answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import audience
from eventmart.plans.common import SNAPSHOT_AS_OF, staged_events
from eventmart.session import new_run_dir, prepare_session
from eventmart.sources.warehouse import Run, Warehouse

DAYS = "audience_days"


def renew_days(run: Run, staged: DataFrame, dates: DataFrame | None = None) -> None:
    """Summarise the events of ``dates`` (event_date), by default of all, and replace only their summaries."""
    events = staged if dates is None else staged.join(dates.select("event_date").distinct(), "event_date", "left_semi")
    run.add(DAYS, audience.daily_audience(events), keys=["event_date"])


def audience_sizes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Users who were active, filled a cart or left one unbought in the week and four weeks up to each date."""
    prepare_session(spark)
    warehouse = warehouse or new_run_dir(spark, "audience_sizes")
    run = Run(spark, warehouse, SNAPSHOT_AS_OF)
    renew_days(run, staged_events(spark, root))
    run.finish()
    return audience.audience_sizes(Warehouse(spark, warehouse).read(DAYS))
