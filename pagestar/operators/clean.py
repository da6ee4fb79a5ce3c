"""Cleaning of staged or extracted records by site layout.

All steps keep one row per input row; only drop_tba_rows removes rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestar.functions.text import cut_after_year, cut_before, strip
from pagestar.operators.sequence import ordered_scan

LIST_DETAIL = "list_detail"
RAGGED_TABLE = "ragged_table"

# Anchored date fill of ragged lists: rows before the first STOP row take the
# date of the latest ANCHOR row at or before them (launch-roster characters).
ANCHOR_NAME = "Tracer"
STOP_NAME = "Ana"

# Ordered patch rules of ragged lists, applied one after another so that each
# rule sees the results of the earlier ones: (when, column, value).
def correction_rules() -> list[tuple[Column, str, str]]:
    date, member, name = F.col("release_date"), F.col("member"), F.col("name")
    return [
        (date.contains("2016") & (member == "Brazil"), "name", "Lucio"),
        (date.contains("2016") & (member == "Sweden"), "name", "Torbjorn"),
        (name == "Wrecking Ball", "member", "The Moon"),
        (name == "Juno", "member", "Mars"),
        (name == "Bastion", "gender", "Genderless"),
    ]


def clean_list_detail(df: DataFrame) -> DataFrame:
    """Top faction (text before '(', unstripped) and the bare release date."""
    return (df.withColumn("member", cut_before("member"))
            .withColumn("release_date", cut_after_year("release_date")))


def with_anchor_columns(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Add _anchor_date and _stop (and the fact id when id_col is given) in one pass.

    Per file in row_pos order: _anchor_date is the release_date of the latest
    ANCHOR_NAME row at or before the row, _stop the row_pos of the file's
    first STOP_NAME row.  The id is the row's rank among its site's rows by
    (file_name, row_pos).
    """
    return ordered_scan(df, ["site"], "file_name", "row_pos", F.col("name") == ANCHOR_NAME,
                        "release_date", F.col("name") == STOP_NAME, id_col, "_anchor_date", "_stop")


def anchored_date(applies: Column | None = None) -> Column:
    """release_date after the anchored fill (needs with_anchor_columns)."""
    before_stop = F.col("_stop").isNull() | (F.col("row_pos") < F.col("_stop"))
    cond = before_stop if applies is None else applies & before_stop
    return F.when(cond, F.col("_anchor_date")).otherwise(F.col("release_date"))


def fill_release_from_anchor(df: DataFrame) -> DataFrame:
    """Overwrite release_date on launch-roster rows with the anchor's date.

    Per file in row_pos order: rows before the first STOP_NAME row get the
    release_date of the latest ANCHOR_NAME row at or before them (NULL when
    none); with no stop row every row is filled.  Later rows keep their date.
    """
    return (with_anchor_columns(df).withColumn("release_date", anchored_date())
            .drop("_anchor_date", "_stop"))


def apply_corrections(df: DataFrame, rules: list[tuple[Column, str, str]] | None = None,
                      applies: Column | None = None) -> DataFrame:
    """Apply ordered (predicate, column, value) patches; NULL never matches.

    With applies, only rows where it holds are patched.
    """
    for pred, col, value in (rules if rules is not None else correction_rules()):
        cond = pred if applies is None else applies & pred
        df = df.withColumn(col, F.when(cond, F.lit(value)).otherwise(F.col(col)))
    return df


def strip_date_notes(df: DataFrame) -> DataFrame:
    """release_date cut before the first '(' and stripped: '24 May 2016 (launch)' -> '24 May 2016'."""
    return df.withColumn("release_date", strip(cut_before("release_date")))


def clean_ragged(df: DataFrame) -> DataFrame:
    """Anchored date fill, then corrections, then removal of date notes."""
    return strip_date_notes(apply_corrections(fill_release_from_anchor(df)))


def clean_by_layout(records: DataFrame, id_col: str | None = None) -> DataFrame:
    """Clean records (with a layout column) as their site's layout requires, in one pass.

    List-detail records are cut; ragged-list records get the anchored date
    fill, the corrections and the removal of date notes; other layouts pass
    unchanged.  With id_col, the fact id is added by the same scan.
    """
    ragged = F.col("layout") == RAGGED_TABLE
    listed = F.col("layout") == LIST_DETAIL
    df = with_anchor_columns(records, id_col).withColumn("release_date", anchored_date(ragged))
    df = apply_corrections(df, applies=ragged)
    return (df.withColumn("member", F.when(listed, cut_before("member")).otherwise(F.col("member")))
            .withColumn("release_date",
                        F.when(listed, cut_after_year("release_date"))
                        .when(ragged, strip(cut_before("release_date")))
                        .otherwise(F.col("release_date")))
            .drop("_anchor_date", "_stop"))


def drop_tba_rows(records: DataFrame) -> DataFrame:
    """Remove ragged-list rows whose date is exactly 'TBA'; NULL dates stay."""
    tba = (F.col("layout") == RAGGED_TABLE) & F.col("release_date").eqNullSafe("TBA")
    return records.where(~tba)
