"""Input and output paths for named queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ictalwatch import schemas
from ictalwatch.session import configure, new_scratch_path
from ictalwatch.sources.tables import collect_montage_names, read_table
from ictalwatch.streaming.runner import Run


class Workspace:
    """Input tables at ``<data_dir>/<name>.parquet`` and a unique output directory per run. Configures the session."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = configure(spark)
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLES[name])

    def montage(self) -> list[str]:
        return collect_montage_names(self.table("montage"))

    def output(self, name: str) -> str:
        return f"{self._output_root}/{name}"

    def run(self) -> Run:
        """Return the configuration for a streaming run that processes all available input and then stops."""
        return Run(self.output("checkpoint"))

    @cached_property
    def _output_root(self) -> str:
        return new_scratch_path(self.spark, "run")
