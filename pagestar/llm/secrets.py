"""Secrets in texts, also below layers of URL, Unicode, base64 and compressed encodings."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pagestar.llm.batches import map_texts
from pagestar.sources.tables import read_table

# Kinds of secrets: pattern, group that must be long enough, and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
# A run of 16 is what the whole pattern keeps, and runs are not cut by a longer match elsewhere.
_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_KIND_ORDER = {kind: k for k, kind in enumerate(KINDS)}

# Stretches that may hold an encoded layer, and the escapes within them. They start where a text or a stretch
# without escapes does, so that a long one is read only once.
_URL = re.compile(r"(?<![^\s%])[^\s%]*(?:%[0-9A-Fa-f]{2}[^\s%]*)+")
_URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?<![^\s\\])[^\s\\]*(?:\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})[^\s\\]*)+")
_UNICODE_ESCAPES = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
# Base64 may be wrapped: lines that hold nothing else belong together.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
_BASE64_LINE = re.compile(r"[ \t]*[A-Za-z0-9+/_-]+[ \t\r]*")
_STANDARD = str.maketrans("-_", "+/", " \t\r\n=")
# No secret is shorter, so shorter layers hold none.
_SHORTEST = 16
# How gzip and zlib data begin.
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
# Packed data is read and unfolded in pieces of these sizes.
_READ, _PIECE = 1 << 16, 1 << 20
# A stretch without a break is kept whole up to this length where it crosses pieces; a longer one goes on
# with its last characters only.
LONGEST_STRETCH, _OVERLAP = 1 << 26, 1 << 12

Span = tuple[int, int, str]
# The range of the original text that a range of a decoded text comes from.
Place = Callable[[int, int], tuple[int, int]]
Layer = tuple[str, Place]


def base_spans(text: str) -> list[Span]:
    """(start, end, kind) of the secrets that stand in a text as they are, end exclusive."""
    found = [(m.start(), m.end(), "hex") for m in _LONG_HEX.finditer(text)]
    for kind in ("assign", "access"):
        pattern, group, least = KINDS[kind]
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def _layers(text: str, place: Place) -> Iterator[Layer]:
    """Every stretch of a text that one decoding step turns into other text."""
    if "%" in text:
        for m in _URL.finditer(text):
            yield _unescaped(m, place, _URL_ESCAPES, lambda e: unquote(e[0], errors="replace"))
    if "\\" in text:
        for m in _UNICODE.finditer(text):
            yield _unescaped(m, place, _UNICODE_ESCAPES, lambda e: chr(int(e[1] or e[2], 16)))
    for m in _BASE64.finditer(text):
        yield from _from_base64(m, place)


def _unescaped(stretch: re.Match, place: Place, escapes: re.Pattern, decode: Callable[[re.Match], str]) -> Layer:
    text, parts, origins, at = stretch.string, [], [], stretch.start()
    for m in escapes.finditer(text, stretch.start(), stretch.end()):
        decoded = decode(m)
        parts += [text[at : m.start()], decoded]
        origins += [(k, k + 1) for k in range(at, m.start())] + [m.span()] * len(decoded)
        at = m.end()
    origins += [(k, k + 1) for k in range(at, stretch.end())]
    return "".join([*parts, text[at : stretch.end()]]), lambda a, b: place(origins[a][0], origins[b - 1][1])


def _from_base64(stretch: re.Match, place: Place) -> Iterator[Layer]:
    """The texts that a stretch encodes, read from each of its first four characters.

    Four characters are three bytes, so this reads every text in it, whatever stands before or after, such
    as a path or the next line's first word. Bytes that are no text around it do no harm.
    """
    run = stretch[0]
    body = run.translate(_STANDARD)
    wrapped = "\n" in run
    chars = cache(lambda: [k for k, c in enumerate(run) if not c.isspace()])

    for skip in range(4):
        # A single character after the last group of four encodes no byte.
        part = body[skip : len(body) - ((len(body) - skip) % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        if len(data) < _SHORTEST:
            continue

        def origin(a: int, b: int, skip: int = skip) -> tuple[int, int]:
            first, last = skip + a // 3 * 4, skip + (b - 1) // 3 * 4 + 3
            if wrapped:
                first, last = chars()[first], chars()[min(last, len(chars()) - 1)]
            return place(stretch.start() + first, stretch.start() + min(last + 1, len(run)))

        yield data.decode("latin-1"), origin
        at = 0
        while m := _PACKED.search(data, at):
            end, whole = m.end(), False
            for _, end, whole in _unpacked(data, m.start()):
                pass
            span = origin(m.start(), end)
            for piece in _pieces(part for part, _, _ in _unpacked(data, m.start())):
                yield piece, lambda a, b, span=span: span
            at = end if whole else m.start() + 1


def _unpacked(data: bytes, start: int) -> Iterator[tuple[bytes, int, bool]]:
    """Unfold packed data from a start: parts, where each part's input ends, and whether the data is complete there.

    Packed data that follows directly belongs to it. Damaged data gives what stands before the damage.
    """
    view, at = memoryview(data), start
    while _PACKED.match(data, at):
        unpacker = zlib.decompressobj(wbits=47)
        while not unpacker.eof:
            rest = view[at : at + _READ]
            at += len(rest)
            try:
                part = unpacker.decompress(rest, _PIECE)
                while part and not unpacker.eof:
                    yield part, at, False
                    part = unpacker.decompress(unpacker.unconsumed_tail, _PIECE)
            except zlib.error:
                return
            if unpacker.eof:
                at -= len(unpacker.unused_data)
                yield part, at, True
            elif not rest:
                return


def _pieces(parts: Iterator[bytes]) -> Iterator[str]:
    """Join parts to pieces of bounded size; what may go on after a piece's end is repeated in the next."""
    held, new, size = "", [], 0
    for part in parts:
        new.append(part.decode("latin-1"))
        size += len(part)
        # Pieces grow with what they repeat, so that a long stretch isn't read over and over.
        if size >= max(_PIECE, len(held)):
            piece = "".join([held, *new])
            yield piece
            held, new, size = piece[_unfinished(piece) :], [], 0
    if new:
        yield "".join([held, *new])


def _unfinished(text: str) -> int:
    """Where the last stretch of a text begins that following text may continue."""
    end = len(text)
    begin = text.rfind("\n") + 1
    while begin and (begin == end or _BASE64_LINE.fullmatch(text, begin, end)):
        end = begin - 1
        begin = text.rfind("\n", 0, end) + 1
    start = max(begin, text.rfind(" ", begin, end) + 1, text.rfind("\t", begin, end) + 1)
    # The name of a secret may stand before its value, apart from it.
    while start and text[start - 1] in " \"':=":
        start -= 1
    start = max(start - _SHORTEST, 0)
    return start if len(text) - start <= LONGEST_STRETCH else len(text) - _OVERLAP


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Secrets of a text: those that stand in it as they are, and all with those of encoded layers.

    Stretches that decode to other text are scanned and unwrapped in turn, until no new text appears; a
    text that was seen at the same place before ends its branch. Layers are made one at a time and packed
    ones in pieces, so memory stays bounded however much a text unfolds to. A secret in a layer takes the
    span of the original characters that encode it, and of all the packed data where a packed layer lies
    between. Null and empty texts have none.
    """
    text = text or ""
    plain = base_spans(text)
    found = set(plain)
    work = [(_layers(text, lambda a, b: (a, b)), set())]
    while work:
        layers, seen = work[-1]
        layer, place = next(layers, ("", None))
        if place is None:
            work.pop()
            continue
        if len(layer) < _SHORTEST or (key := (hash(layer), place(0, 1))) in seen:
            continue
        seen.add(key)
        found.update((*place(start, end), kind) for start, end, kind in base_spans(layer))
        # A large piece remembers its own layers, and only while it is at work.
        work.append((_layers(layer, place), seen if len(layer) < _PIECE else set()))
    return sorted(plain, key=_span_order), sorted(found, key=_span_order)


def _span_order(span: Span) -> tuple[int, int, int]:
    start, end, kind = span
    return start, _KIND_ORDER[kind], end


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every document of docs (doc_id, text), one row per document.

    doc_id; n_assign, n_access, n_hex: secrets that stand in the text as they are; base_sha256: digest
    of their spans; spans: all secrets, those of encoded layers included, as kind:start:end in order of
    start, comma-joined. Positions count characters. Other columns of docs are ignored.
    """

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column("text").to_pylist():
            plain, found = find_secrets(text)
            kinds = [kind for _, _, kind in plain]
            rows.append((*(kinds.count(kind) for kind in KINDS),
                         hashlib.sha256(_joined(plain).encode()).hexdigest(), _joined(found)))
        columns = list(zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
             *(pa.array(c, pa.string()) for c in columns[3:])],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign bigint, n_access bigint, n_hex bigint"
    return map_texts(docs.select("doc_id", "text"), scan, f"{schema}, base_sha256 string, spans string")


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def masked(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every secret, encoded or not, replaced by a mask; overlapping secrets by one."""
    _, found = find_secrets(text)
    if not found:
        return text
    parts, at = [], 0
    for start, end, _ in found:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """docs with every secret in the text column masked; all columns and rows stay."""

    def replace(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([masked(t) for t in batch.column("text").to_pylist()], pa.string())
        return batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return map_texts(docs, replace, docs.schema)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents table; see secret_spans."""
    return secret_spans(read_table(spark, tables_dir, "documents"))
