"""The cleaned 80/20 split: written tables are disjoint, complete, exactly sized and typed like the reference rows."""

import os
import tempfile

from lodestar.operators.sampling import sample_size
from lodestar.plans.extract import preprocess_split_extract
from lodestar.plans.reference_sql import STREAM_EXTRACT_INGEST

from compare import duck, same_rows


def test_split_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    target = tempfile.mkdtemp(prefix="run-test-split-")
    result = preprocess_split_extract(spark, folder, target=target)
    main = spark.read.parquet(os.path.join(target, "main"))
    holdout = spark.read.parquet(os.path.join(target, "holdout"))
    n = result.count()
    assert holdout.count() == sample_size(n, 0.2) and main.count() == n - holdout.count()
    assert main.join(holdout, "line_no").count() == 0
    assert {r[0] for r in main.select("line_no").union(holdout.select("line_no")).collect()} == \
        {r[0] for r in result.select("line_no").collect()}
    typed = [tuple(r) for r in result.drop("split").collect()]
    assert same_rows(typed, duck(folder).sql(STREAM_EXTRACT_INGEST).fetchall()) is None


def test_split_does_not_depend_on_partitioning(spark, data_root):
    from lodestar.plans.extract import split_extract
    from lodestar.sources.tables import read_extract

    lines = read_extract(spark, os.path.join(data_root, "sf0.01"))
    a = {r[0] for r in split_extract(lines).where("split = 'holdout'").select("line_no").collect()}
    b = {r[0] for r in split_extract(lines.repartition(7)).where("split = 'holdout'").select("line_no").collect()}
    assert a == b
