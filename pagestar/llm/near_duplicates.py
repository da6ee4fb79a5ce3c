"""Near-duplicate documents: banded MinHash candidates, screened by odd sketches, confirmed on full sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.llm import minhash
from pagestar.llm.batches import map_texts
from pagestar.llm.components import connected_components
from pagestar.llm.words import mix
from pagestar.sources.tables import materialize, new_run_folder, read_table

SIMILARITY_PERCENT = 75
# Standard deviations by which a sketch distance may exceed the one expected at the required similarity.
TOLERANCE = 4.0
_WORDS = minhash.SKETCH_BITS // 64


def near_duplicates(spark: SparkSession, docs: DataFrame, row_key: str | None = None) -> DataFrame:
    """One row per document of docs (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at least
    0.75. component_id is the smallest doc_id reachable over links, kept marks that document.
    Texts that are null, empty or without words have no shingles and are linked with nothing. Rows that
    repeat a doc_id are judged each by its own text. Rows with a null doc_id take part in links but
    name no component, unless all of the component's are null. Other columns of docs are ignored.

    row_key names a bigint column that tells rows apart whose doc_ids don't. It is added to the result,
    and kept then marks exactly one row of each component: of those with the smallest doc_id, the one with
    the smallest key.
    """
    signed = materialize(spark, _signatures(docs, row_key), new_run_folder(spark, "signatures"))
    links = _links(spark, docs, signed)
    members = connected_components(spark, links)
    keys = [row_key] if row_key else []
    placed = signed.select("doc_id", "n_shingles", "set_id", *keys).join(
        members.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    first = [F.min(F.struct(F.col("doc_id").isNull(), "doc_id", k))[k].alias("first_key") for k in keys]
    lowest = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"), *first)
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    kept = (F.col("n_shingles") == 0) | (F.col(row_key) == F.col("first_key")) if row_key else F.col("doc_id").eqNullSafe(component_id)
    return placed.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), kept.alias("kept"), *keys)


def _signatures(docs: DataFrame, row_key: str | None) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets), band keys, odd sketch and row key of each document."""
    keys = [row_key] if row_key else []

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, first = minhash.shingle_sets(batch.column("text"))
        sizes = np.diff(first)
        filled = sizes > 0
        sampled = minhash.samples(values, first)
        bands = np.zeros((len(sizes), minhash.BANDS), dtype=np.uint64)
        bands[filled] = minhash.band_keys(sampled)
        sketches = minhash.odd_sketches(values, first)
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes, pa.int64()), _set_ids(values, first),
            _lists(bands.view(np.int64)), _lists(sketches.view(np.int64)), *(batch.column(k) for k in keys)],
            names=["doc_id", "n_shingles", "set_id", "bands", "sketch", *keys])

    columns = ["doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>, sketch array<bigint>", *(f"{k} bigint" for k in keys)]
    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text", *keys), sign, ", ".join(columns))


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).ravel()))


def _set_ids(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """128 bits from two sums over the members of each set."""
    sums = np.zeros((len(values) + 1, 2), dtype=np.uint64)
    np.cumsum(values, out=sums[1:, 0])
    np.cumsum(mix(values + np.uint64(1)), out=sums[1:, 1])
    ids = (sums[first[1:]] - sums[first[:-1]]).tobytes()
    return pa.array([ids[k : k + 16] for k in range(0, len(ids), 16)], pa.binary())


def _links(spark: SparkSession, docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Confirmed links (a, b) between different sets, enough to connect every component.

    Each band key first links its members to one of them. Where that leaves a key's members in several
    components, all members outside the first one's component are compared with those of other
    components, so no link that would join two components is missed. Of the keys that two sets share,
    only the first compares them.
    """
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
        F.min("doc_id").alias("doc_id"))
    # Most keys have one member, so only keys and ids are shuffled until the shared ones are known.
    keys = sets.select("set_id", F.posexplode("bands").alias("band", "key"))
    # A key's leader depends on the key, so that a set meets different leaders.
    leader = F.min(F.struct(F.xxhash64("set_id", "key").alias("rank"), F.col("set_id").alias("leader")))
    shared = keys.groupBy("key").agg(leader["leader"].alias("leader"), F.count("*").alias("members")).where("members > 1")
    members = materialize(spark, keys.join(shared.drop("members"), "key"), new_run_folder(spark, "band-members"))
    near = materialize(spark, sets.join(members.select("set_id").distinct(), "set_id", "left_semi"),
                       new_run_folder(spark, "band-sets"))
    keyed = materialize(spark, members.join(near, "set_id"), new_run_folder(spark, "band-keys"))
    leaders = near.select(F.col("set_id").alias("leader"), F.col("n").alias("leader_n"), F.col("sketch").alias("leader_sketch"))
    first_pairs = keyed.where(F.col("set_id") != F.col("leader")).join(leaders, "leader").where(
        _may_link("n", "leader_n", "sketch", "leader_sketch")).select(
        F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")).distinct()

    shingles = materialize(spark, _shingles(docs, near.select("doc_id")), new_run_folder(spark, "shingles"))
    links = materialize(spark, _confirmed(first_pairs, shingles), new_run_folder(spark, "links"))

    members = connected_components(spark, links).withColumnRenamed("node", "set_id")
    placed = keyed.join(members, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    homes = placed.where("set_id = leader").select("key", F.col("component").alias("home"))
    placed = placed.join(homes, "key")
    outside = placed.where("component != home").select(
        "key", F.col("set_id").alias("a"), F.col("n").alias("a_n"), F.col("sketch").alias("a_sketch"),
        F.col("component").alias("a_component"), F.col("bands").alias("a_bands"), "band")
    others = placed.join(outside.select("key").distinct(), "key", "left_semi").where("set_id != leader").select(
        "key", F.col("set_id").alias("b"), F.col("n").alias("b_n"), F.col("sketch").alias("b_sketch"),
        F.col("component").alias("b_component"), F.col("bands").alias("b_bands"), (F.col("component") == F.col("home")).alias("b_home"))
    second_pairs = outside.join(
        others, (outside["key"] == others["key"]) & (F.col("a_component") != F.col("b_component"))
        & (F.col("b_home") | (F.col("a") < F.col("b"))) & _may_link("a_n", "b_n", "a_sketch", "b_sketch")
        & (F.array_position(F.zip_with("a_bands", "b_bands", lambda x, y: x == y), True) == F.col("band") + 1)
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return links.union(_confirmed(second_pairs, shingles))


def _may_link(n: str, other_n: str, sketch: str, other_sketch: str) -> Column:
    """Whether the set sizes and the odd sketches of two sets allow the required similarity.

    For two sets at exactly that similarity, the bins that hold members of their union follow from the
    sizes, and so do the expected number of samples only one of them has and of bits that differ.
    """
    similarity, bins, bits = SIMILARITY_PERCENT / 100, minhash.BINS, minhash.SKETCH_BITS
    load = (F.col(n) + F.col(other_n)) / ((1 + similarity) * bins)
    unshared = bins * (2 * (1 - F.exp(-load * (1 + similarity) / 2)) - 2 * similarity * (1 - F.exp(-load)))
    expected = bits / 2 * (1 - F.exp(-2 * unshared / bits))
    deviation = F.sqrt(1 + bins * (1 - F.exp(-load) * (1 + load)) + unshared * unshared / bits)
    apart = sum((F.bit_count(F.col(sketch)[k].bitwiseXOR(F.col(other_sketch)[k])) for k in range(_WORDS)), F.lit(0))
    fits = 100 * F.least(n, other_n) >= SIMILARITY_PERCENT * F.greatest(n, other_n)
    return fits & (apart <= expected + TOLERANCE * deviation)


def _shingles(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """set_id and the full shingle set of the documents chosen (doc_id)."""

    def list_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, first = minhash.shingle_sets(batch.column("text"))
        return pa.RecordBatch.from_arrays([
            _set_ids(values, first),
            pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))],
            names=["set_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(
        chosen.distinct().withColumnRenamed("doc_id", "chosen"),
        F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")
    return map_texts(texts, list_sets, "set_id binary, shingles array<bigint>").dropDuplicates(["set_id"])


def _confirmed(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have the required similarity."""
    both = pairs.join(shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("a_set")), "a").join(
        shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("b_set")), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("total")).where(
        100 * F.col("common") >= SIMILARITY_PERCENT * (F.col("total") - F.col("common"))).select("a", "b")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table; see near_duplicates."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"))
