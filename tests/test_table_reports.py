"""The reports on input tables, against the files' own schemas and names worked by hand."""

import pyarrow.parquet as pq
import pytest

from wellspark import jobs
from wellspark.sources.tables import INPUT_TABLES, column_report, name_report, table_path

TYPES = {"string": "string", "large_string": "string", "int64": "bigint", "int32": "int", "double": "double", "date32[day]": "date",
         "timestamp[us]": "timestamp_ntz", "timestamp[ns]": "timestamp_ntz"}


def test_column_report_equals_the_stored_schemas(spark, small):
    expected = []
    for name in INPUT_TABLES:
        file = pq.ParquetFile(table_path(small, name))
        for i, field in enumerate(file.schema_arrow, 1):
            expected.append((name, i, field.name, field.name, TYPES[str(field.type)], file.metadata.num_rows))
    assert sorted(map(tuple, jobs.load_tables_job(spark, small).collect())) == sorted(expected)
    names = [(table, i, source, clean) for table, i, clean, source, *_ in expected]
    assert sorted(map(tuple, jobs.normalize_columns_job(spark, small).collect())) == sorted(names)


def test_names_are_cleaned_and_clashes_refused(spark, tmp_path):
    made = {"Vol Gas Prod (Mcf)": "Vol_Gas_Prod_Mcf", "n-Butane": "nButane", "x-y/z %": "xy_z_", "a.b (c)": "a.b_c"}
    spark.createDataFrame([(1,) * 4, (2,) * 4], ", ".join(f"`{c}` int" for c in made)).write.parquet(f"{tmp_path}/wells.parquet")
    report = [(r.ordinal, r.source_name, r.column_name, r.data_type, r.row_count) for r in column_report(spark, str(tmp_path), ["wells"]).collect()]
    assert sorted(report) == [(i, source, clean, "int", 2) for i, (source, clean) in enumerate(made.items(), 1)]
    assert {r.source_name: r.clean_name for r in name_report(spark, str(tmp_path), ["wells"]).collect()} == made
    spark.createDataFrame([(1, 2)], "`C2 RF` int, c2_rf int").write.parquet(f"{tmp_path}/plants.parquet")
    with pytest.raises(ValueError, match="'C2 RF'.*'c2_rf'"):
        column_report(spark, str(tmp_path), ["plants"])
    with pytest.raises(FileNotFoundError, match="gas"):
        column_report(spark, str(tmp_path), ["gas"])
