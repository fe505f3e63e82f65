"""Secret scans: fixed credential patterns plus strings that a primed compressor finds new.

A credential is random, so it does not compress, even next to text and names
like those around it.  Every candidate string in a sensitive context is
measured by its marginal cost: the bytes that zstandard needs for a dictionary
of common words and identifiers, the surrounding text and the candidate, less
those without the candidate.  Words, paths and repeated names cost
little; keys and passwords cost nearly as many bytes as they have characters.
A private key between its BEGIN and END lines is one secret, and what follows a
secret is measured too, so keys and lists over many lines are found whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.llm.common import python_ready
from paysentry.sources.tables import read_table

#: Kinds found by pattern, in the order used for ties, then the kind found by novelty.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_NAMES = ("passw", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Words that make the text after them sensitive, and the strings there that may be credentials.
SENSITIVE = re.compile(r"(passw|passphrase|secret|token|api.?key|credential|private.?key|bearer|authorization)",
                       re.IGNORECASE | re.ASCII)
SENSITIVE_NAMES = ("passw", "passphrase", "secret", "token", "api", "credential", "private", "bearer", "authori")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~!@#$%^&*-]{12,}")

#: The value assigned to a name that holds a sensitive word: a whole string in quotes, or as far as a bare one goes.
VALUE = re.compile(r"""[\w.-]*["'\]]*\s*(?::=|=>|[:=])\s*(?:(["'`])((?:(?!\1)\S){6,})\1|([A-Za-z0-9+/_=~!@#$%^&*.?-]{6,}))""",
                   re.ASCII)
#: Values that only name where the secret is kept.
REFERENCE = re.compile(r"\$\{[^{}]*\}|\$[A-Z]+(?:_[A-Z]+)*|%\(\w+\)s|\{\{[^{}]*\}\}")

#: The line before a private key; the key ends at the next such dashes, those of its END line.
KEY_HEAD, DASHES = re.compile(r"PRIVATE KEY(?: BLOCK)?-----"), "-----"
#: The lines of a key whose END line is missing, the last of them of any length.
KEY_LINES = re.compile(r"""(?:(?:\s|\\[nr])+[A-Za-z0-9+/=]{40,})+(?:(?:\s|\\[nr])[A-Za-z0-9+/=]+(?=[\n\r\\"']|$))?""")
#: What may stand between the lines of one secret; in quoted source code the n of a line break joins the next line.
LINE_BREAK = re.compile(r"""["',+\s\\]*[\s\\]["',+\s\\]*""")

#: Characters after a sensitive word or a secret in which a candidate must start, and those around it that it is compressed with.
REACH, SURROUNDINGS = 48, 400

#: Ordinary prose, so that the compressor knows how common each letter is even in a short text.
ORDINARY = b"""
The quick report on international organizations was written in straightforward language so that everyone could
understand what happened between the government and its representatives. Nevertheless some questions about the
responsibility for these decisions remain open, and a number of people would rather have seen further information
before anything was published.
"""
#: Common identifiers and values that often follow a sensitive word without being secret.
IDENTIFIERS = b"""
access_token refresh_token client_secret client_id api_key authorization authentication credentials
password_hash password_reset current_password new_password confirm_password secret_manager secretsmanager
environment variable os.environ getenv process.env configuration settings parameter placeholder example
changeme your_password_here your-api-key-here undefined null none true false default localhost
application/json Content-Type text/html https://www.example.com/ username administrator database connection
function return class import export const public static private protected string integer boolean object
tokenizer tokenization max_tokens num_tokens token_type_ids input_tokens output_tokens special_tokens
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxx ****************
"""
#: Least marginal bytes per character of a reported string.
NOVEL_FROM = 0.74

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())])
_SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("novelty", T.DoubleType())]))


class NoveltyMeter:
    """Marginal compressed bytes per character of a string, given the text around it."""

    def __init__(self) -> None:
        self._compress = zstandard.ZstdCompressor(compression_params=zstandard.ZstdCompressionParameters.from_level(
            9, write_content_size=False)).compress

    def __call__(self, text: str, start: int, end: int, since: int | None = None) -> float:
        """``since`` is where a secret starts that the string continues; its lines make each other look common."""
        if since is None:
            around = text[max(0, start - SURROUNDINGS):start] + "\n" + text[end:end + SURROUNDINGS]
        else:
            around = text[max(0, since - SURROUNDINGS):since] + "\n"
        around = ORDINARY + IDENTIFIERS + around.replace(text[start:end], "").encode()  # a secret's copies don't tell it is common
        found = text[start:end].encode()
        return (len(self._compress(around + found)) - len(self._compress(around))) / len(found)


def private_keys(text: str, novelty: NoveltyMeter) -> list[tuple[int, int]]:
    """Start and end of what stands between the BEGIN and END lines of private keys, unless nothing in it is new.

    A key that is cut off goes as far as its lines do.
    """
    keys = []
    for head in KEY_HEAD.finditer(text):
        end = text.find(DASHES, head.end())
        if end < 0 or not text.startswith("-----END", end):
            end = lines.end() if (lines := KEY_LINES.match(text, head.end())) else head.end()
        if any(novelty(text, *m.span()) >= NOVEL_FROM for m in CANDIDATE.finditer(text, head.end(), end)):
            body = text[head.end():end]
            keys.append((end - len(body.lstrip()), head.end() + len(body.rstrip())))
    return keys


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same stretches of text without overlaps, in order."""
    out = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def overlapping(taken: list[tuple[int, int]], start: int, end: int) -> int | None:
    """End of the last of the ``taken`` stretches that shares characters with start to end, or None."""
    at = bisect_left(taken, (end,)) - 1
    return taken[at][1] if at >= 0 and taken[at][1] > start else None


def first_from(pattern: re.Pattern, text: str) -> Callable[[int], re.Match | None]:
    """A search for the first match at or after a place; asked for ever later places, it reads the text once."""
    ahead, over = None, False

    def first(at: int) -> re.Match | None:
        nonlocal ahead, over
        if not over and (ahead is None or ahead.start() < at):
            ahead = pattern.search(text, at)
            over = ahead is None
        return ahead

    return first


def copies(text: str, spans: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """Where else in the text the found strings stand whole, outside all spans."""
    strings = ahocorasick.Automaton()
    for _, start, end, novelty in spans:
        strings.add_word(text[start:end], (end - start, novelty))
    strings.make_automaton()
    taken, found = joined([(start, end) for _, start, end, _ in spans]), []
    for last, (length, novelty) in strings.iter_long(text):
        start, end = last + 1 - length, last + 1
        if (overlapping(taken, start, end) is None and not text[start - 1:start].isalnum()
                and not text[end:end + 1].isalnum()):
            found.append(("novel", start, end, novelty))
    return found


def find_secrets(text: str | None, novelty: NoveltyMeter) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, novelty) of every secret in the whole text, in code points, by start and kind."""
    if not text:
        return []
    found, lower = [], text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans = [(kind, start, end, novelty(text, start, end)) for kind, start, end in found]
    if any(name in lower for name in SENSITIVE_NAMES):
        keys = private_keys(text, novelty)
        spans += [("novel", *key, novelty(text, *key)) for key in keys]
        taken, last, candidate = joined([(start, end) for _, start, end in found] + keys), -1, first_from(CANDIDATE, text)
        for word in SENSITIVE.finditer(text):
            at, reach, since = max(word.end(), last), word.end() + REACH, None
            value = VALUE.match(text, at) if at == word.end() else None
            if value and REFERENCE.fullmatch(value[2] or value[3]):
                at, value = value.end(), None
            while value or (m := candidate(at)) and m.start() <= reach:
                start, end = value.span(2 if value[1] else 3) if value else m.span()
                quoted, value = bool(value and value[1]), None
                if since is not None and not LINE_BREAK.fullmatch(text, at, start):
                    since = None
                at = last = end
                near = overlapping(taken, start, end)
                if near is not None and near >= end and overlapping(taken, start, start + 1) == near:
                    at = last = near
                elif (cost := novelty(text, start, end, since)) >= NOVEL_FROM or near is not None and quoted:
                    spans.append(("novel", start, end, cost))
                elif near is None:
                    since = None
                    continue
                reach, since = at + REACH, start if since is None else since
        if novel := [span for span in spans if span[0] == "novel"]:
            spans += copies(text, novel)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(_SPANS)
def _secrets(texts: pa.Array) -> pa.Array:
    meter = NoveltyMeter()
    return pa.array([[dict(zip(("kind", "start", "end", "novelty"), span)) for span in find_secrets(text.as_py(), meter)]
                     for text in texts], pa.list_(_SPAN))


@F.arrow_udf(T.StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    meter, out = NoveltyMeter(), []
    for text in texts:
        text, parts, at = text.as_py(), [], 0
        for _, start, end, _ in find_secrets(text, meter):
            if start >= at:
                parts += [text[at:start], "[secret removed]"]
            at = max(at, end)
        out.append("".join([*parts, text[at:]]) if at else text)
    return pa.array(out, pa.string())


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``secrets``, the spans found in each whole text.

    A span has its kind, start and end (code points, end exclusive) and
    novelty.  Null and empty texts have no secrets, repeated rows are scanned
    alike, an empty table gives no rows, and other input columns are ignored.
    """
    python_ready(docs.sparkSession)
    return docs.select("doc_id", _secrets("text").alias("secrets"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; null texts stay null, all rows and columns stay."""
    python_ready(docs.sparkSession)
    return docs.withColumn("text", _redacted("text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in KINDS[:3]],
        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "novel")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count("novel"))
