"""Personal data in texts: known forms by patterns, and others by the words that lead up to them.

E-mail addresses, IP addresses, card numbers and phone numbers that have a known form are found as they
are. They are the seeds for the rest: the two words before an identifier (its lead) tell of its kind, if
those words stand before such identifiers more often than not. Leads and identifiers form a graph in which
each is scored by its neighbours in turn, so that trusted leads find identifiers of other forms, and these
find further leads. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestar.sources.tables import materialize, new_run_folder, read_table

# Forms of each kind. Possessive repeats and borders before a match keep the time linear in the text; they
# match what the plain forms would.
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(FORMS)
# Characters that a text must have for a form to occur.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
# What else may be an identifier: a token with digits or an @, and groups of digits that follow it.
OTHER = "other"
_OTHER_FORM = (r"""(?<![^\s"'(\[<])(?=[^\s0-9@]*+[0-9@])[A-Za-z0-9+(][A-Za-z0-9@._%+()/#-]*[A-Za-z0-9]"""
               r"""(?:\x20[0-9(][0-9().-]*[0-9])*+""")
LEAST_LENGTH, MOST_LENGTH, LEAST_DIGITS = 6, 64, 4

# The two words before an identifier, with nothing but opening marks in between, and those before any word.
_LEAD = r"""(?<=\s)(\S{1,60})\s{1,20}(\S{1,60})\s{1,20}["'(\[<]{0,8}$"""
_LEAD_REACH = 200
_WORD_PAIR = r"(?<!\S)(?=(\S{1,60} \S{1,60}) )"

# A lead is trusted with this many different identifiers, if this share of its occurrences leads to one.
LEAST_SUPPORT, LEAST_TRUST = 3, 0.5
ROUNDS = 3
# One in so many documents is searched for leads before the others.
FIRST_PART = 16


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its check digit."""
    from_right = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda k: F.struct(
        k.alias("k"), F.substring(digits, -k, F.lit(1)).cast("int").alias("d")))
    values = F.transform(from_right, lambda x: F.when(x["k"] % 2 == 1, x["d"]).when(
        x["d"] > 4, 2 * x["d"] - 9).otherwise(2 * x["d"]))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a kind's form counts."""
    n_digits = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(n_digits.between(12, 19), passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return n_digits.between(9, 15)
    if kind == OTHER:
        return F.length(value).between(LEAST_LENGTH, MOST_LENGTH) & ((n_digits >= LEAST_DIGITS) | value.contains("@"))
    return F.lit(True)


def _found(kind: str, form: str) -> Column:
    """All matches of a form in text."""
    found = F.regexp_extract_all("text", F.lit(form), F.lit(0))
    return F.when(F.col("text").contains(_SIGNS[kind]), found) if kind in _SIGNS else found


def _lead(before: Column) -> Column:
    """The last two words of what stands before an identifier, or an empty string."""
    words = F.regexp_extract(F.right(before, F.lit(_LEAD_REACH)), _LEAD, 0)
    return F.regexp_extract(F.lower(F.regexp_replace(words, r"\s+", " ")), r"^(\S+ \S+)", 1)


def _matches(kind: str, form: str) -> Column:
    """The matches in the column of a kind's name, with the number of characters between each and the one before."""
    found = F.col(kind)
    # A space tells that the text begins with a whole word; behind a match, the rest of a word may follow.
    between = F.transform(F.slice(F.split("text", form, -1), F.lit(1), F.size(found)), lambda gap, k: F.when(
        k == 0, F.concat(F.lit(" "), gap)).otherwise(gap))
    matches = F.zip_with(found, between, lambda value, gap: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(value).alias("size"),
        F.when(F.length(value) <= MOST_LENGTH, F.lower(value)).alias("value"), _lead(gap).alias("lead"),
        _is_valid(kind, value).alias("valid")))
    return F.when(F.size(found) > 0, F.transform(matches, lambda m, k: m.withField("nth", k).withField(
        "gap", m["gap"] - (k == 0).cast("int"))))


def find_identifiers(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Identifiers of known forms, and tokens that may be others, in docs (doc_id, text).

    One row each: row (tells the rows of docs apart), doc_id, kind (OTHER for tokens), start, end, value in
    lower case and lead, the two words before it. Every row of docs has at least one row, of nulls if need be.
    """
    forms = [*FORMS.items(), (OTHER, _OTHER_FORM)]
    none = F.array().cast(f"array<{_MATCH}>")
    found = F.concat(*(F.coalesce(_matches(kind, form).cast(f"array<{_MATCH}>"), none) for kind, form in forms))
    matched = docs.select("doc_id", "text", *(_found(kind, form).alias(kind) for kind, form in forms)).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("found"))
    matched = materialize(spark, matched, new_run_folder(spark, "identifiers"))

    one_kind = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    # Where both start at one place, the known form comes first.
    before, after = (Window.partitionBy("row").orderBy(order, F.col("kind") == OTHER).rowsBetween(Window.unboundedPreceding, -1)
                     for order in (F.asc("start"), F.desc("start")))
    placed = (matched.repartition("row").select("row", "doc_id", F.explode_outer("found").alias("m"))
              .select("row", "doc_id", "m.*")
              .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(one_kind))
              .withColumn("start", F.col("end") - F.col("size")))
    known = F.col("valid") & (F.col("kind") != OTHER)
    covered = (F.max(F.when(known, F.col("end"))).over(before) > F.col("start")) | (
        F.min(F.when(known, F.col("start"))).over(after) < F.col("end"))
    placed = placed.withColumn("covered", F.coalesce(covered, F.lit(False)))
    # What doesn't count stays as a row of nulls, since every row of docs must keep one.
    kept = F.col("valid") & ~((F.col("kind") == OTHER) & F.col("covered"))
    return placed.select("row", "doc_id", *(F.when(kept, F.col(c)).alias(c) for c in ("kind", "start", "end", "value")),
                         F.when(kept & (F.col("lead") != ""), F.col("lead")).alias("lead"))


_MATCH = "struct<kind:string,gap:int,size:int,value:string,lead:string,valid:boolean,nth:int>"


def _lead_totals(spark: SparkSession, docs: DataFrame, leads: DataFrame) -> DataFrame:
    """How often each of leads (lead, times) occurs in docs, whatever follows it: lead, total.

    Leads that are too common to be trusted, however the rest of docs looks, are left out. A first part of
    docs shows most of them, so that words like "of the" aren't counted through all the others.
    """
    texts = F.regexp_replace(F.lower("text"), r"\s+", " ")
    first = F.pmod(F.xxhash64("text"), F.lit(FIRST_PART)) == 0
    counts = leads.withColumn("total", F.lit(0).cast("long"))
    for k, part in enumerate((first, ~first)):
        # The written leads' size decides whether they are broadcast.
        counts = materialize(spark, counts, new_run_folder(spark, f"lead-counts-{k}"))
        pairs = docs.where(part).select(F.explode(F.regexp_extract_all(texts, F.lit(_WORD_PAIR), F.lit(1))).alias("lead"))
        more = pairs.join(counts.select("lead"), "lead").groupBy("lead").agg(F.count("*").alias("more"))
        counts = counts.join(more, "lead", "left").select("lead", "times", (F.col("total") + F.coalesce("more", F.lit(0))).alias("total"))
        counts = counts.where(F.col("times") >= LEAST_TRUST * F.col("total"))
    # Lower case may make a word too long to be counted.
    return materialize(spark, counts.where("total > 0").select("lead", "total"), new_run_folder(spark, "lead-totals"))


def trusted_identifiers(spark: SparkSession, docs: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Tokens that trusted leads show to be personal data: value, kind and trust.

    A lead's trust in a kind is the trusted share of what follows it anywhere in docs. An identifier's trust
    is the chance that one of its leads is right. Seeds are trusted fully.
    """
    edges = materialize(spark, identifiers.where("lead is not null and value is not null").groupBy(
        "lead", "value", "kind").agg(F.count("*").alias("times")), new_run_folder(spark, "leads"))
    leads = edges.groupBy("lead").agg(F.count_distinct("value").alias("n"), F.sum("times").alias("times"))
    totals = _lead_totals(spark, docs, leads.where(F.col("n") >= LEAST_SUPPORT).select("lead", "times"))
    edges = materialize(spark, edges.join(totals, "lead"), new_run_folder(spark, "scored-leads"))

    seeds = edges.where(F.col("kind") != OTHER).select("lead", "value", "kind", "times", "total", F.lit(1.0).alias("trust"))
    others = edges.where(F.col("kind") == OTHER).drop("kind")
    trusted, found = seeds, None
    for k in range(ROUNDS):
        trusted_leads = trusted.groupBy("lead", "kind").agg(
            (F.sum(F.col("trust") * F.col("times")) / F.first("total")).alias("trust"), F.count("*").alias("support"))
        trusted_leads = trusted_leads.where((F.col("support") >= LEAST_SUPPORT) & (F.col("trust") >= LEAST_TRUST))
        doubt = F.greatest(1 - F.col("trust"), F.lit(1e-9))
        by_kind = others.join(trusted_leads.select("lead", "kind", "trust"), "lead").groupBy("value", "kind").agg(
            (1 - F.exp(F.sum(F.log(doubt)))).alias("trust"))
        best = by_kind.groupBy("value").agg(F.max(F.struct("trust", "kind")).alias("best")).select("value", "best.*")
        found = materialize(spark, best, new_run_folder(spark, f"trusted-{k}"))
        trusted = seeds.unionByName(others.join(found, "value").select(*seeds.columns))
    return found


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end in order, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Personal data of each document of docs (doc_id, text), one row for each row of docs.

    doc_id; n_email, n_ip, n_card, n_phone: identifiers of known forms; base_sha256: digest of their spans;
    spans: all spans, those found by their leads included, as kind:start:end in order of start, comma-joined;
    n_found: how many of them were found by their leads. Positions count characters, end exclusive. Null and
    empty texts have none. Repeated rows and doc_ids count each for itself; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    identifiers = materialize(spark, find_identifiers(spark, docs), new_run_folder(spark, "placed-identifiers"))
    found = trusted_identifiers(spark, docs, identifiers).select("value", F.col("kind").alias("found_kind"), F.lit(OTHER).alias("kind"))
    spans = identifiers.where(F.col("kind") == OTHER).join(found, ["value", "kind"]).select(
        "row", "doc_id", F.col("found_kind").alias("kind"), "start", "end", F.lit(True).alias("found"))
    spans = spans.unionByName(identifiers.select(
        "row", "doc_id", F.when(F.col("kind") != OTHER, F.col("kind")).alias("kind"), "start", "end", F.lit(False).alias("found")))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind")
    base = F.col("kind").isNotNull() & ~F.col("found")
    grouped = spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), *(F.count_if(base & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS),
        F.collect_list(F.when(base, span)).alias("base"), F.collect_list(F.when(F.col("kind").isNotNull(), span)).alias("all"),
        F.count_if("found").alias("n_found"))
    return grouped.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                          _joined(F.col("all")).alias("spans"), "n_found")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the documents table; see personal_data."""
    return personal_data(spark, read_table(spark, tables_dir, "documents"))
