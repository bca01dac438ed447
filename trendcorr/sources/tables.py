"""Raw input tables: one Parquet file or folder per table under a root folder.

Each reader selects the declared columns by name, so scans only read what the
jobs use and column order in the files does not matter.  Timestamps are read
as Spark ``TIMESTAMP`` (UTC instants).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of each input table, in the order the jobs expect them.
INPUT_COLUMNS = {
    "areas": ("area_id", "area_code", "name", "country", "population", "kind"),
    "products": ("product_id", "product_code", "title", "brand", "category",
                 "scent", "listed_on"),
    "trackers": ("tracker_id", "product_id", "area_code", "keywords",
                 "start_date", "active", "created_at"),
    "case_reports": ("area_code", "obs_date", "number_of_cases", "loaded_at"),
    "case_feeds": ("feed_id", "area_code", "fetched_at", "http_status", "body"),
    "review_pages": ("page_id", "product_id", "crawl_id", "page_no", "url",
                     "fetched_at", "http_status", "html"),
    "product_reviews": ("review_id", "product_id", "review_date", "review",
                        "stars", "loaded_at"),
    "job_runs": ("run_id", "tracker_id", "started_at", "status"),
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` with its declared columns."""
    df = spark.read.parquet(table_path(root, name))
    cols = INPUT_COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Inputs:
    """Lazy accessors for the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def areas(self) -> DataFrame:
        return self.table("areas")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def trackers(self) -> DataFrame:
        return self.table("trackers")

    @property
    def case_reports(self) -> DataFrame:
        return self.table("case_reports")

    @property
    def case_feeds(self) -> DataFrame:
        return self.table("case_feeds")

    @property
    def review_pages(self) -> DataFrame:
        return self.table("review_pages")

    @property
    def product_reviews(self) -> DataFrame:
        return self.table("product_reviews")
