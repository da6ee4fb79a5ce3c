"""Personal data against plain regular expressions, and identifiers that only their leads give away.

All names, addresses and numbers are made up for these tests.
"""

import hashlib
import random
import re
import time

from pagestar.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def base(text):
    found = [(m.start(), k, m.end(), kind) for k, kind in enumerate(FORMS) for m in re.finditer(FORMS[kind], text or "")
             if valid(kind, m[0])]
    counts = tuple(sum(f[3] == kind for f in found) for kind in FORMS)
    return (*counts, hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found)).encode()).hexdigest())


def scan(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, kind string")
    rows = personal_data.personal_data(spark, docs).collect()
    assert len(rows) == len(texts)
    return {r["doc_id"]: r for r in rows}


def test_known_forms_equal_plain_expressions(spark):
    rng = random.Random(3)
    parts = ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3", "0255.1.01.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "@", "+", "..",
             "+49 (151) 555-0199", "+1.2", "x%y+z@mail.example.com.", " ", "\n", "é", "😀", "12", "-", "(", "7", "ab", "5500000000000004"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(1500)]
    texts += [None, "", "@", "a" * 3000, "a.b@c" * 300, "a@b" + ".c" * 20_000, "1.1.1.1 " * 3000, "1" * 3000, "12 " * 10_000]
    found = scan(spark, texts)
    for k, text in enumerate(texts):
        row = found[k]
        assert tuple(row[c] for c in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256")) == base(text), text[:99]


def test_time_is_linear(spark):
    scan(spark, ["warm up"])
    began = time.time()
    scan(spark, ["a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "+1" * 1_000_000, "a@" * 1_000_000])
    assert time.time() - began < 60


def test_leads_find_other_identifiers(spark):
    words = "and then we went on to see the old town by the sea with all our things in a bag".split()
    rng = random.Random(8)

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    seeds = [f"{prose(20)} please call +1 555 {k:03} 0199 {prose(9)}" for k in range(30)]
    seeds += [f"{prose(9)} the +1 555 {k:03} 0177 {prose(9)}" for k in range(30)]
    hidden = f"Österreich: Please call 0555/{123456} or write"
    # The token follows a lead that only the token above shares with the seeds.
    linked = [f"{prose(5)} my line 0555/{123456 + k} {prose(5)} please call 0555/{123456 + k} {prose(3)}" for k in range(1, 9)]
    only_linked = f"{prose(5)} my line 0555/777777 {prose(5)}"
    clean = f"{prose(30)} to see 0555/999999 {prose(30)} with 12345678 things"
    texts = [*seeds, *linked, hidden, only_linked, clean]
    found = scan(spark, texts)
    start = hidden.index("0555")
    assert found[len(texts) - 3]["spans"] == f"phone:{start}:{start + 11}"
    start = only_linked.index("0555")
    assert found[len(texts) - 2]["spans"] == f"phone:{start}:{start + 11}"
    assert found[len(texts) - 1]["spans"] == "" and found[len(texts) - 1]["n_found"] == 0
    assert found[0]["spans"].count(":") == 2 and found[0]["n_found"] == 0


def test_rest_of_a_word_is_no_lead(spark):
    """Between two numbers stands ", or", which occurs nowhere as two words of its own."""
    texts = [f"call +1 555 {k:03} 0199, or +1 555 {k:03} 0177, or 0555/{123456 + k} now" for k in range(5)]
    found = scan(spark, texts)
    assert all((row["n_phone"], row["n_found"]) == (2, 0) for row in found.values())


def test_rows_are_kept_apart(spark):
    docs = spark.createDataFrame([(1, "a@b.example"), (1, "a@b.example"), (None, None), (None, "1.2.3.4")], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["n_email"], r["n_ip"]) for r in personal_data.personal_data(spark, docs).collect())
    assert rows == [(0, 0, 0), (0, 0, 1), (1, 1, 0), (1, 1, 0)]
    assert personal_data.personal_data(spark, docs.limit(0)).count() == 0
