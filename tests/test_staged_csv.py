from conftest import rows

from pagestar.plans import loading, staging, storage
from pagestar.sources.tables import STAGED_RECORDS, new_run_folder, site_catalog

# Made-up records with the values a CSV dialect gets wrong: quotes, commas,
# embedded newlines, leading and trailing spaces, empty strings and NULLs.
RECORDS = [
    ("f 1", "w00", 0, 'Bo "Ace", Jr', "Male", "  North ", None, "May 1, 2020"),
    ("f 1", "w00", 1, "Line\nbreak", " ", None, None, " "),
    ("f/2", "w00", 0, "Al\\", "Female", 'x""', None, "TBA"),
]
COLUMNS = "file_name string, site string, row_pos long, name string, gender string, region string, faction string, release_date string"


def test_export_replaces_an_earlier_one(spark, tables_dir):
    target = storage.new_target()
    first = loading.export_staged_csv(spark, tables_dir, target)
    assert rows(first) == rows(staging.clean_staged_records(spark, tables_dir))

    other = new_run_folder(spark, "test-tables")
    spark.createDataFrame(RECORDS, COLUMNS).write.parquet(f"{other}/{STAGED_RECORDS}.parquet")
    site_catalog(spark, tables_dir).write.parquet(f"{other}/site_catalog.parquet")
    second = loading.export_staged_csv(spark, other, target)
    assert rows(second) == rows(staging.clean_staged_records(spark, other))
    assert second.count() == len(RECORDS)
