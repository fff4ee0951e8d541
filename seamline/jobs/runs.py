"""Jobs that process the raw simulation runs."""

from pyspark.sql import DataFrame

from seamline.jobs.run import Run
from seamline.operators.ordering import write_sorted


def sort_runs(run: Run) -> DataFrame:
    """Write an index of all runs sorted by vehicle class and run ID, and return it with row numbers."""
    run.tables.check("sim_runs")
    index = run.tables["sim_runs"].select(
        "run_id", "vehicle_class", "region", "powertrain", "year"
    )
    return write_sorted(
        index, ["vehicle_class", "run_id"], run.edition.path("sorted_runs")
    )
