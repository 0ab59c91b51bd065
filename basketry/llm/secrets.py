"""Finding credentials in texts, also inside encoded and compressed layers.

Every text is scanned for assigned passwords and keys, cloud access keys and
long hexadecimal strings (the base spans). Then its encoded parts are unwrapped:
URL escapes and Unicode escapes in place, base64 strings with whatever they
hold, also if they are wrapped over several lines. Bytes in any of these forms may
be compressed. Each unwrapped layer is scanned and unwrapped in turn; one that
holds itself is not taken up again there, so texts that decode to themselves end. Escapes
that were escaped again, however often, are unwrapped in one step.
What is found in a layer is reported at the place in the original text that it
came from: the lines of a base64 string that hold it, or all of a compressed part.

Defined results for odd rows: a null or empty text has no spans. Repeated rows
are judged alike, an empty table gives an empty result. Compressed data is
unpacked and scanned piece by piece, whatever its size; if it is damaged or cut
off, what comes before that is scanned.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.corpus import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("passw", "secret", "token", "api")

# The sign that begins an escape may be escaped itself, any number of times.
URL_ESCAPE = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
UNICODE_ESCAPE = re.compile(r"(?:\\(?:u005[Cc]|x5[Cc])*u[0-9A-Fa-f]{4})+|\\(?:u005[Cc]|x5[Cc])*x[0-9A-Fa-f]{2}")
LINE = re.compile(r"[A-Za-z0-9+/_-]+")
PADDING = re.compile("={0,2}")
# A line of at least 16 signs, with those around it that may belong to the same string.
BASE64 = re.compile(r"""(?<![A-Za-z0-9+/_-])
    (?:[A-Za-z0-9+/_-]{16,}+|[A-Za-z0-9+/_-]++(?=\r?\n[ \t]*+[A-Za-z0-9+/_-]{16}))
    (?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)*+""", re.X)
# Escaped bytes that begin as gzip, zlib or bzip2 data do; printable bytes may stand for themselves.
URL_PACKED = re.compile(r"""
    (?:%1f%8b|(?:%78|x)%(?:01|5e|9c|da)|(?:%42|B)(?:%5a|Z)(?:%68|h)(?=(?:%3)?[1-9]))
    (?:%[0-9a-f]{2}|[a-z0-9_.~/!*'(),;:@$=+-])*+""", re.X | re.I)
UNICODE_PACKED = re.compile(r"""
    (?:(?:\\x|\\u00)1f(?:\\x|\\u00)8b|(?:x|(?:\\x|\\u00)78)(?:\^|(?:\\x|\\u00)(?:01|5e|9c|da))|
       (?:B|(?:\\x|\\u00)42)(?:Z|(?:\\x|\\u00)5a)(?:h|(?:\\x|\\u00)68)(?=(?:(?:\\x|\\u00)3)?[1-9]))
    (?:(?:\\x|\\u00)[0-9a-f]{2}|\\[abfnrtv0\\'"/]|[\x20-\x5b\x5d-\x7e\x80-\xff])*+""", re.X | re.I | re.A)
BYTE = re.compile(r"(?:%|\\x|\\u00)([0-9A-Fa-f]{2})|\\(.)|(.)")
CONTROLS = dict(zip("abfnrtv0", "\a\b\f\n\r\t\v\0"))
# Where a text can be cut without cutting anything looked for, unless the line has escapes.
CUT = re.compile(r"""[^A-Za-z0-9+/_.=:%\\"'\s~!*(),;@$-]|(?<=\s)[A-Za-z]++\x20++(?=[A-Za-z])""")
ODD_SIGN = re.compile("[\x00-\x08\x0e-\x1f\x7f-\x9f\ufffd]")
PIECE = 1 << 20

URL_SIGNS = str.maketrans("-_", "+/")

Span = tuple[int, int, int]  # start, end, number of the kind


def scan(text: str) -> list[Span]:
    """The credentials written openly in ``text``."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), 2) for m in HEX.finditer(text)]


def _unescaped_url(escape: str) -> str:
    return bytes.fromhex("".join(e[-2:] for e in escape.split("%")[1:])).decode("utf-8", "replace")


def _unescaped_unicode(escape: str) -> str:
    if escape[-3] == "x":
        return chr(int(escape[-2:], 16))
    units = b"".join(bytes.fromhex(u[-4:]) for u in escape.split("\\")[1:])
    return units.decode("utf-16-be", "replace")


def _packed(data: bytes) -> bool:
    """Whether ``data`` begins as gzip, zlib or bzip2 data does."""
    return (data[:2] == b"\x1f\x8b" or data[:3] == b"BZh" or
            data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2], "big") % 31 == 0)


def _members(data: bytes, more: Iterator[bytes], left: list[bytes]) -> Iterator[bytes]:
    """The content of the compressed streams that follow each other in ``data`` and
    ``more``, piece by piece. What was read beyond them is put into ``left``."""
    while _packed(data):
        unpacker = bz2.BZ2Decompressor() if data[:1] == b"B" else zlib.decompressobj(wbits=47)
        while not unpacker.eof:
            try:
                out = unpacker.decompress(data, PIECE)
            except (zlib.error, OSError):
                return
            if out:
                yield out
            data = getattr(unpacker, "unconsumed_tail", b"")
            if not (data or unpacker.eof or len(out) == PIECE) and not (data := next(more, b"")):
                return
        data = unpacker.unused_data.lstrip(b"\0")
        while len(data) < 3 and (new := next(more, b"")):
            data = (data + new).lstrip(b"\0")
    left.append(data)


class _Decoder:
    """Turns bytes into text that keeps all ASCII characters, in UTF-8, UTF-16 and single-byte encodings alike.

    What is looked for is ASCII. Bytes that are not UTF-8 become replacement characters, and
    dropping NUL leaves the ASCII characters of UTF-16.
    """

    def __init__(self) -> None:
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self.getstate, self.setstate = self._utf8.getstate, self._utf8.setstate

    def decode(self, data: bytes) -> str:
        return self._utf8.decode(data).replace("\0", "")


def _readable(text: str) -> bool:
    """Whether ``text`` is one, perhaps with a few odd signs, and not bytes of another kind."""
    return text.isprintable() or 5 * len(ODD_SIGN.findall(text)) <= len(text)


def _kinds_inside(data: Iterator[bytes], above: frozenset[str], left: list[bytes]) -> set[int]:
    """The kinds of credentials in compressed data, at any depth."""
    first, heads = next(data, b""), set()
    # Data that unpacks to itself never comes to a text.
    while _packed(first) and first not in heads:
        data = _members(first, data, [] if heads else left)
        heads.add(first)
        first = next(data, b"")
    if not heads or _packed(first):
        return set()
    decoder, kinds = _Decoder(), set()
    waiting: list[str] = []
    escaped = False
    for part in chain([first], data, [None]):
        text = decoder.decode(part or b"")
        cut = len(text) if part is None else max((m.end() for m in CUT.finditer(text, max(0, len(text) - 4096))), default=0)
        line = text.rfind("\n", 0, cut) + 1
        if part is None or cut and "\\" not in text[line:cut] and (line or not escaped):
            piece, waiting, text = "".join([*waiting, text[:cut]]), [], text[cut:]
            if piece not in above:
                kinds.update(kind for spans in find_secrets(piece, above) for _, _, kind in spans)
            escaped = False
        waiting.append(text)
        escaped = "\\" in text[text.rfind("\n") + 1:] or escaped and "\n" not in text
    return kinds


def _in_escaped_bytes(text: str, above: frozenset[str]) -> Iterator[Span]:
    """Credentials in compressed data that is written with URL or Unicode escapes."""
    for pattern in (URL_PACKED, UNICODE_PACKED):
        for m in pattern.finditer(text):
            marks = list(BYTE.finditer(text, m.start(), m.end()))
            data = bytes(int(b[1], 16) if b[1] else ord(CONTROLS.get(b[2], b[2]) if b[2] else b[3]) & 255 for b in marks)
            left: list[bytes] = []
            kinds = _kinds_inside(iter([data]), above, left)
            end = marks[len(marks) - 1 - sum(map(len, left))].end()
            yield from ((m.start(), end, kind) for kind in kinds)


def _line_bytes(text: str, lines: Iterator[tuple[int, int]], sizes: list[int]) -> Iterator[bytes]:
    """The bytes that each line of a base64 string completes. Their numbers are put into ``sizes``."""
    rest = ""
    for start, end in lines:
        signs = rest + text[start:end].translate(URL_SIGNS)
        whole = len(signs) & ~3
        data, rest = base64.b64decode(signs[:whole]), signs[whole:]
        sizes.append(len(data))
        if data:
            yield data
    if len(rest) > 1:
        yield base64.b64decode(rest + "=" * (4 - len(rest)))


def _plain(text: str, lines: list[tuple[int, int]], at: int) -> tuple[int, str, list[int], list[int]]:
    """The text in the base64 lines from number ``at`` on: the line it ends before, the text, and
    where the lines of each character start and end."""
    decoder = _Decoder()
    parts, starts, ends, rest, stop = [], [], [], "", at

    def add(data: bytes, begun: int) -> bool:
        """Take up the text in ``data``. So many characters at most have begun in the line before."""
        state = decoder.getstate()
        begun = begun or len(state[0][:1])
        part = decoder.decode(data)
        if not _readable(part):
            decoder.setstate(state)
            return False
        early = min(begun, len(part))
        parts.append(part)
        starts.extend([lines[max(stop - 1, at)][0]] * early + [lines[min(stop, len(lines) - 1)][0]] * (len(part) - early))
        ends.extend([lines[min(stop, len(lines) - 1)][1]] * len(part))
        return True

    while stop < len(lines):
        signs = rest + text[slice(*lines[stop])].translate(URL_SIGNS)
        whole = len(signs) & ~3
        if not add(base64.b64decode(signs[:whole]), 3 if rest else 0):
            break
        rest, stop = signs[whole:], stop + 1
    if len(rest) > 1 and stop > at:
        stop -= 1
        add(base64.b64decode(rest + "=" * (4 - len(rest))), 0)
        stop += 1
    return stop, "".join(parts), starts, ends


def _in_base64(text: str, above: frozenset[str]) -> Iterator[Span]:
    """Credentials in base64 strings, which may go over several lines."""
    for m in BASE64.finditer(text):
        lines = [line.span() for line in LINE.finditer(text, m.start(), m.end())]
        padded = {m.end(): PADDING.match(text, m.end()).end()}
        at = 0
        while at < len(lines):
            start, end = lines[at]
            if end - start >= 4 and _packed(base64.b64decode(text[start:start + 4].translate(URL_SIGNS))):
                sizes: list[int] = []
                left: list[bytes] = []
                kinds = _kinds_inside(_line_bytes(text, islice(lines, at, None), sizes), above, left)
                if kinds:
                    spare = sum(map(len, left))
                    while len(sizes) > 1 and spare >= sizes[-1] > 0:
                        spare -= sizes.pop()
                    at += len(sizes)
                    end = lines[at - 1][1]
                    yield from ((start, padded.get(end, end), kind) for kind in kinds)
                    continue
            stop, layer, starts, ends = _plain(text, lines, at)
            if len(layer) and layer not in above:
                for a, b, kind in chain(*find_secrets(layer, above)):
                    yield starts[a], padded.get(ends[b - 1], ends[b - 1]), kind
            if stop == at:
                # Not a text, but it may hold one.
                inside = base64.b64decode(text[start:start + (end - start & ~3)].translate(URL_SIGNS)).decode("latin-1")
                yield from ((start, padded.get(end, end), kind) for _, _, kind in scan(inside))
            at = max(stop, at + 1)


def _unescaped(text: str, starts: Sequence[int], ends: Sequence[int]) -> Iterator[tuple[str, Sequence[int], Sequence[int]]]:
    """``text`` without its URL escapes, and without its Unicode escapes. ``starts`` and
    ``ends`` give the place of each of its characters in the original text."""
    for pattern, decoded in ((URL_ESCAPE, _unescaped_url), (UNICODE_ESCAPE, _unescaped_unicode)):
        parts, new_starts, new_ends, at = [], [], [], 0
        for m in pattern.finditer(text):
            inner = decoded(m[0])
            parts += [text[at:m.start()], inner]
            new_starts += [*starts[at:m.start()], *[starts[m.start()]] * len(inner)]
            new_ends += [*ends[at:m.start()], *[ends[m.end() - 1]] * len(inner)]
            at = m.end()
        if parts:
            yield "".join([*parts, text[at:]]), [*new_starts, *starts[at:]], [*new_ends, *ends[at:]]


def find_secrets(text: str, above: frozenset[str] = frozenset()) -> tuple[list[Span], list[Span]]:
    """The base spans of ``text``, and those that only its encoded layers show.

    ``above`` are the layers that ``text`` was found in; they are not taken up again.
    """
    base = sorted(scan(text))
    hidden: set[Span] = set()
    above |= {text}
    work, seen = [(text, range(len(text)), range(1, len(text) + 1))], set()
    while work:
        layer, starts, ends = work.pop()
        inner = chain(_in_base64(layer, above), _in_escaped_bytes(layer, above) if "%" in layer or "\\" in layer else ())
        hidden.update((starts[a], ends[b - 1], kind) for a, b, kind in inner)
        for new in _unescaped(layer, starts, ends):
            hidden.update((new[1][a], new[2][b - 1], kind) for a, b, kind in scan(new[0]))
            if (place := (new[0], tuple(new[1]), tuple(new[2]))) not in seen:
                seen.add(place)
                work.append(new)
    return base, sorted(hidden.difference(base))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``.

    A span has ``kind``, ``start`` and ``stop`` (in code points, end exclusive)
    and ``base``, false if it was found in an encoded layer; they are ordered
    by start, then kind.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("base", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                base, hidden = find_secrets(text.as_py() or "")
                spans = sorted([(a, k, b, True) for a, b, k in base] + [(a, k, b, False) for a, b, k in hidden])
                rows.append([{"kind": KINDS[k], "start": a, "stop": b, "base": open_} for a, k, b, open_ in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
             "spans array<struct<kind: string, start: int, stop: int, base: boolean>>")


def redacted(text: str, mark: str = "[secret]") -> str:
    """``text`` with ``mark`` in place of every credential; touching spans become one mark."""
    base, hidden = find_secrets(text)
    spans = sorted(base + hidden)
    reach = [0, *accumulate((end for _, end, _ in spans), max)]
    parts = [text[before:start] + mark if start > before or not before else ""
             for (start, _, _), before in zip(spans, reach)]
    return "".join(parts) + text[reach[-1]:]


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by a mark; null texts stay null."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if (t := x.as_py()) is None else redacted(t) for x in batch.column("text")]
            yield batch.set_column(names.index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every text of ``documents``."""
    found = secret_spans(read_table(spark, folder, "documents"))
    named = "transform({}, s -> concat_ws(':', s.kind, CAST(s.start AS string), CAST(s.stop AS string)))"
    return found.select(
        "doc_id", *[F.expr(f"CAST(size(filter(spans, s -> s.base AND s.kind = '{k}')) AS bigint)").alias(f"n_{k}")
                    for k in KINDS],
        F.sha2(F.concat_ws(",", F.expr(named.format("filter(spans, s -> s.base)"))), 256).alias("base_sha256"),
        F.concat_ws(",", F.expr(named.format("spans"))).alias("spans"))
