"""Secret scans that look through nested encodings.

Every text is scanned as it stands.  Then a worklist unwraps it and scans each
layer again until nothing new appears.  Url and Unicode escapes are decoded in
place, so a secret is found even if only some of its characters are escaped, and
a map of positions leads each find back to just the characters that encode it.
Base64, with or without compressed data inside, becomes a layer of its own, whose
finds take the span of the whole encoded part.  Escapes only ever shrink a text,
and no part is unwrapped twice to the same content, so encodings that lead back
to themselves end; a part that occurs again is found at each of its places.

Each row is handled on its own: no shuffle, and a lost task is simply rerun.

Defined results: a null or empty text has no finds; repeated rows get the same
finds; an empty table gives an empty result; new columns never replace existing
ones, since callers name them.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote_to_bytes

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Find = tuple[str, int, int]  # kind, start, end in code points, end exclusive

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS = 6, 20

# Both start with a plain character, which lets the search skip to it.
_ESCAPES = re.compile(r"%[0-9A-Fa-f]{2}(?:%[0-9A-Fa-f]{2})*|\\u[0-9A-Fa-f]{4}(?:\\u[0-9A-Fa-f]{4})*")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# Lines that base64 could be wrapped into; what follows the last one up to the line's end may close a string.
_LINES = re.compile(
    r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++(?=={0,2}["']?[,;)]?[ \t]*+(?:\r?\n|\Z)))++={0,2}"""
)
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")


def direct_finds(text: str) -> list[Find]:
    """Secrets in plain sight, leftmost and non-overlapping per kind, by kind and place."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _unpacked(data: bytes) -> bytes | None:
    """Contents of zlib or gzip data."""
    if data[:2] != b"\x1f\x8b" and (len(data) < 2 or data[0] & 15 != 8 or int.from_bytes(data[:2], "big") % 31):
        return None
    try:
        return zlib.decompressobj(wbits=47).decompress(data)
    except zlib.error:
        return None


def _from_base64(part: str) -> str:
    """The part's content as text, unpacked if it is compressed; bytes that are no UTF-8 are replaced."""
    body = part.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[: len(body) - (len(body) % 4 == 1)]  # a single last character holds no byte
    data = base64.b64decode(body + "=" * (-len(body) % 4))
    seen = set()
    while (inner := _unpacked(data)) is not None and inner not in seen:
        seen.add(inner)
        data = inner
    return data.decode("utf-8", "replace")


def _wrapped(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and joined lines of base64 that is wrapped at one width.

    The first line may be shorter or longer, since other text can stand before
    the data or belong to it; the last one may be shorter.
    """
    for m in _LINES.finditer(text):
        lines = [x.span() for x in _LINE.finditer(text, *m.span())]
        widths = [b - a for a, b in lines]
        at = 0
        while at < len(lines) - 1:
            last = at + 1
            while last < len(lines) - 1 and widths[last + 1] <= widths[last] == widths[at + 1]:
                last += 1
            for first in {at, at + (widths[at] != widths[at + 1])} - {last}:
                yield lines[first][0], lines[last][1], "".join(text[a:b] for a, b in lines[first : last + 1])
            at = last


@dataclass
class Layer:
    """A decoded text, and where in the outer text each of its characters starts and ends."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def outer(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])


def _unescaped(run: re.Match) -> tuple[str, list[int]]:
    """The text of a run of escapes, and how many characters encode each of its own."""
    if run[0][0] == "%":
        # Bytes that are no UTF-8 stay apart as one character each.
        text = unquote_to_bytes(run[0]).decode("utf-8", "surrogateescape")
        return text, [3 * len(c.encode("utf-8", "surrogateescape")) for c in text]
    units = b"".join(int(code, 16).to_bytes(2, "little") for code in run[0].split("\\u")[1:])
    text = units.decode("utf-16-le", "surrogatepass")
    return text, [12 if ord(c) > 0xFFFF else 6 for c in text]


def without_escapes(layer: Layer) -> Layer | None:
    """The layer with all its escapes decoded in place; None if it has none."""
    if "%" not in layer.text and "\\u" not in layer.text:
        return None
    parts, widths, at = [], [], 0
    for run in _ESCAPES.finditer(layer.text):
        text, own = _unescaped(run)
        parts += [layer.text[at : run.start()], text]
        widths += [np.ones(run.start() - at, np.int64), np.array(own, np.int64)]
        at = run.end()
    if not parts:
        return None
    parts.append(layer.text[at:])
    width = np.concatenate([*widths, np.ones(len(layer.text) - at, np.int64)])
    end = np.cumsum(width)
    return Layer("".join(parts), layer.starts[end - width], layer.ends[end - 1])


def encoded_parts(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and content of the base64 parts of ``text``, wrapped ones first as a whole, then by line."""
    for start, end, part in _wrapped(text):
        yield start, end, _from_base64(part)
    for m in _BASE64.finditer(text):
        yield m.start(), m.end(), _from_base64(m[0])


def all_finds(text: str) -> tuple[list[Find], list[Find]]:
    """Finds in plain sight, and those that only inner layers show, mapped to the outer text."""
    plain = direct_finds(text)
    hidden: set[Find] = set()
    seen: set[tuple[int, int, str]] = set()
    places = np.arange(len(text) + 1)
    work = [Layer(text, places[:-1], places[1:])]
    while work:
        layer = work.pop()
        if layer.text is not text:
            for kind, s, e in direct_finds(layer.text):
                start, end = layer.outer(s, e)
                if text[start:end] != layer.text[s:e]:
                    hidden.add((kind, start, end))
        if (inner := without_escapes(layer)) is not None:
            work.append(inner)
        for s, e, content in encoded_parts(layer.text):
            start, end = layer.outer(s, e)
            if content and (start, end, content) not in seen:
                seen.add((start, end, content))
                work.append(Layer(content, np.full(len(content), start), np.full(len(content), end)))
    return plain, sorted(hidden.difference(plain), key=_place)


def _place(find: Find) -> tuple[int, int, int]:
    return find[1], KINDS.index(find[0]), find[2]


_FINDS = "struct<plain:array<struct<kind:string,start:long,end:long>>,hidden:array<struct<kind:string,start:long,end:long>>>"


def finds_of(text: Column) -> Column:
    """A struct of two arrays of spans, ``plain`` and ``hidden``, each ordered by start, then kind."""

    @F.pandas_udf(_FINDS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        both = [all_finds(t or "") for t in texts]
        rows = [[[{"kind": k, "start": s, "end": e} for k, s, e in sorted(part, key=_place)] for part in found] for found in both]
        return pd.DataFrame(rows, columns=["plain", "hidden"])

    return scan(text)


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every find in ``text`` replaced by ``mask``; null texts stay null."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else without(t, mask))

    return docs.withColumn(text, cleaned(F.col(text)))


def without(text: str, mask: str) -> str:
    """``text`` with its finds masked; touching or overlapping finds share one mask."""
    plain, hidden = all_finds(text)
    out, at = [], 0
    for _, start, end in sorted([*plain, *hidden], key=lambda f: f[1:]):
        if start > at or not out:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])
