"""Silver built day by day equals the full build, and untouched release months keep their files."""

import tempfile

from pyspark.sql import functions as F
from marquee.plans.incremental import bring_in, silver_incremental_build
from marquee.plans.silver import read_bronze


def newest_parts(table):
    newest = f"version={table.next_version() - 1}/"
    return [part for part, (folder, _) in table.parts().items() if folder.startswith(newest)]


def test_empty_bronze(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert bring_in(read_bronze(spark, sf0001).limit(0), folder, F.lit(True)) == set()
