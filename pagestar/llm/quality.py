"""Quality of documents by a decision list: ordered rules of thresholds, learnt from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.llm.batches import map_texts
from pagestar.llm.words import Words, find_words, mix, window_hashes, window_starts
from pagestar.sources.tables import materialize, new_run_folder, read_table

REPEAT_WINDOW = 3
FEWEST_WORDS = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lone")
# What the rules look at, as SQL over the counts.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "double(n_dup_lines)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "lone_share": "n_lone / greatest(n_words, 1)",
}
# Most labelled documents that rules are learnt from, in the order of a hash of doc_id.
TRAINING_ROWS = 30_000
THRESHOLDS, MOST_CONDITIONS = 64, 4
LEAST_PRECISION = 0.7

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?"))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80


@dataclass(frozen=True)
class Condition:
    """feature <= bound, or feature > bound."""

    feature: str
    below: bool
    bound: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] <= self.bound if self.below else table[self.feature] > self.bound

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value <= self.bound if self.below else value > self.bound


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule])


def _grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition of highest information gain until only bad documents are covered."""
    rule, inside = (), np.ones(len(bad), dtype=bool)
    while len(rule) < MOST_CONDITIONS and bad[inside].mean() < 1:
        p, best = bad[inside].sum(), (0.0, None)
        before = np.log2(p / inside.sum())
        for feature, values in table.items():
            current, labels = values[inside], bad[inside]
            for bound in np.unique(np.quantile(current, np.linspace(0, 1, THRESHOLDS), method="lower")):
                low = current <= bound
                for below, part in ((True, low), (False, ~low)):
                    hits = labels[part].sum()
                    gain = hits * (np.log2(hits / part.sum()) - before) if hits else 0.0
                    if gain > best[0] + 1e-9:
                        best = gain, Condition(feature, below, _midpoint(current, bound))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(table)
    return rule


def _midpoint(values: np.ndarray, bound: float) -> float:
    """Halfway from a bound to the next value, so that a rule keeps its distance from both sides."""
    above = values[values > bound]
    return float((bound + above.min()) / 2) if len(above) else float(bound)


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Cut conditions off the end while that helps on documents the rule was not grown on."""

    def worth(kept: Rule) -> float:
        inside = _covered(kept, table)
        hits = bad[inside].sum()
        return (2 * hits - inside.sum()) / max(inside.sum(), 1)

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth) if rule else rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Sequential covering: find a rule for bad documents, set aside what it covers, and go on.

    table has one array for each feature. Every third document prunes the rule that the others grew. The
    list ends when no rule is right often enough on both parts.
    """
    rules: list[Rule] = []
    turn = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), dtype=bool)
    while bad[left & ~turn].any():
        grown = _grow({f: v[left & ~turn] for f, v in table.items()}, bad[left & ~turn])
        rule = _prune(grown, {f: v[left & turn] for f, v in table.items()}, bad[left & turn])
        inside = left & _covered(rule, table) if rule else np.zeros(len(bad), dtype=bool)
        if inside.sum() < 3 or bad[inside].mean() < LEAST_PRECISION or bad[inside & turn].sum() * 2 < (inside & turn).sum():
            break
        rules.append(rule)
        left &= ~inside
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The number of the first rule that fits, from 1; null if none does."""
    chain = F
    for number, rule in enumerate(rules, 1):
        chain = chain.when(reduce(Column.__and__, [c.column() for c in rule]), number)
    return F.lit(None).cast("int") if chain is F else chain


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS of every text of docs (doc_id, text); null texts count as empty.

    word_chars: characters in words; n_symbols: of #*$%&|<>; n_dup_lines: lines with a word that equal an
    earlier one; n_repeat_words: words in windows of three that the text has twice or more; n_capitals:
    A-Z; n_marks: ! and ?; n_lone: words of one character.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        lengths = _running(_CHARACTERS[words.data])
        characters = lengths[words.end] - lengths[words.start]
        columns = [words.counts, _by_document(characters, words)]
        edges = words.edges
        in_text = [_running(kind[words.data]) for kind in (_SYMBOLS, _CAPITALS, _MARKS)]
        symbols, capitals, marks = (sums[edges[1:]] - sums[edges[:-1]] for sums in in_text)
        data = words.data.tobytes()
        lines = [_repeated_lines(data[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        columns += [symbols, np.array(lines), _by_document(_repeated_words(words), words), capitals, marks,
                    _by_document(characters == 1, words)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                                          names=["doc_id", *COUNTS])

    return map_texts(docs.select("doc_id", "text"), count, ", ".join(
        [f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *(f"{c} bigint" for c in COUNTS)]))


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _by_document(values: np.ndarray, words: Words) -> np.ndarray:
    sums = _running(values)
    return sums[words.first[1:]] - sums[words.first[:-1]]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _repeated_words(words: Words) -> np.ndarray:
    """Whether each word lies in a window that its document has more than once."""
    start = np.flatnonzero(window_starts(words.first, REPEAT_WINDOW))
    windows = window_hashes(words.hashes(), REPEAT_WINDOW)[start] ^ mix(words.documents[start].astype(np.uint64) + np.uint64(1))
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = start[counts[place] > 1]
    changes = np.zeros(len(words.start) + REPEAT_WINDOW + 1, dtype=np.int64)
    np.add.at(changes, again, 1)
    np.add.at(changes, again + REPEAT_WINDOW, -1)
    return np.cumsum(changes)[: len(words.start)] > 0


def judge_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every document of docs (doc_id, text), rules learnt from labels (doc_id, quality).

    base_failed marks texts of fewer than 50 words or with more than half their words in repeated windows.
    rule is the number of the first learnt rule that the document fits, null if none; kept is false for
    either. Without labelled documents only the base decides. Null texts count as empty; repeated
    documents are judged each; other columns are ignored.
    """
    counted = materialize(spark, text_counts(docs), new_run_folder(spark, "quality-counts"))
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").alias("known_id")).agg(
        F.min("quality").alias("quality")).orderBy(F.xxhash64("known_id"), "known_id").limit(TRAINING_ROWS)
    sample = counted.join(F.broadcast(known), F.col("doc_id") == F.col("known_id")).select(
        "known_id", (F.col("quality") == 0).alias("bad"), *(F.expr(sql).alias(f) for f, sql in FEATURES.items()))
    # Of rows with one doc_id, the first by its values teaches.
    first = sample.groupBy("known_id").agg(F.min(F.struct("bad", *FEATURES)).alias("first"))
    rows = first.select("known_id", "first.*").toPandas().sort_values("known_id")
    rules = learn_rules({f: rows[f].to_numpy(float) for f in FEATURES}, rows["bad"].to_numpy(bool)) if len(rows) else []
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.withColumns({"base_failed": failed, "rule": rule_number(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the documents table by its labels table; see judge_quality."""
    return judge_quality(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
