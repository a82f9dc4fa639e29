"""Detect and redact credentials, including those inside nested encodings.

A worklist starts with the original text. Each layer is scanned, and every decoding of part of it
(see `decoders`) is queued as another layer until no new ones appear. Findings are mapped back
through their parent layers to code point offsets in the original text.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tasteloom.llm.decoders import DecodedText, Span, iter_decodings
from tasteloom.llm.texts import map_texts, to_python


class SecretRule(NamedTuple):
    """A rule that flags a match if its capture `group` has at least `min_length` characters."""

    kind: str
    pattern: re.Pattern
    group: int
    min_length: int


ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = (
    SecretRule(
        "assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6
    ),
    SecretRule("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    SecretRule("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
)
# Finding kind for an encoded span that exceeds the decode budget and so may hide secrets.
OPAQUE = "opaque"
SECRET_KINDS = (*(rule.kind for rule in RULES), OPAQUE)

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, layers: string>>"
PLACEHOLDER = "[REDACTED]"
MAX_EXPANSION = 64
MIN_DECODE_BUDGET = 16 << 20


class Finding(NamedTuple):
    """A secret's span in the original text and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: str


class _Layer(NamedTuple):
    decoded: DecodedText
    parent: "_Layer | None"

    def finding(self, kind: str, span: Span) -> Finding:
        layer, encodings = self, []
        while layer.parent:
            span = layer.decoded.locate(*span)
            encodings.append(layer.decoded.encoding)
            layer = layer.parent
        return Finding(kind, *span, ">".join(reversed(encodings)))

    def findings(self, whole_matches: bool) -> Iterator[Finding]:
        for kind, pattern, group, min_length in RULES:
            for match in pattern.finditer(self.decoded.text):
                if len(match[group]) >= min_length:
                    yield self.finding(kind, match.span(0 if whole_matches else group))


def find_secrets(text: str, whole_matches: bool = False) -> list[Finding]:
    """Return all secrets sorted by start, then kind, each reported once at its shallowest layer.

    A layer whose content was already seen at the same span is skipped: it is either a cycle or the
    same encodings decoded in a different order. The total decode budget is `MAX_EXPANSION` times
    the text length, and at least `MIN_DECODE_BUDGET` characters. A span that exceeds the remaining
    budget is reported as opaque.

    An assignment's span covers its value, or starts at the key name if `whole_matches` is set.
    """
    worklist = deque([_Layer(DecodedText("", text, lambda *span: span), None)])
    seen = {(text, 0, len(text))}
    decode_budget = max(MIN_DECODE_BUDGET, MAX_EXPANSION * len(text))
    findings: list[Finding] = []
    while worklist:
        layer = worklist.popleft()
        findings += layer.findings(whole_matches)
        for decoded in iter_decodings(layer.decoded.text, decode_budget + 1):
            if not decoded.text:
                continue
            child = _Layer(decoded, layer)
            opaque_finding = child.finding(OPAQUE, (0, len(decoded.text)))
            if len(decoded.text) > decode_budget:
                findings.append(opaque_finding)
            elif (
                key := (decoded.text, opaque_finding.start, opaque_finding.end)
            ) not in seen:
                seen.add(key)
                decode_budget -= len(decoded.text)
                worklist.append(child)
    deduplicated = {finding[:3]: finding for finding in reversed(findings)}.values()
    secrets = _drop_partial_findings(deduplicated)
    return sorted(
        secrets,
        key=lambda f: (f.start, bool(f.layers), SECRET_KINDS.index(f.kind), f.end),
    )


def _drop_partial_findings(findings: Iterable[Finding]) -> Iterator[Finding]:
    """Drop partial matches caused by decoding a single line of line-wrapped base64."""
    max_ends: dict[tuple[str, int], int] = {}
    for finding in sorted(findings, key=lambda f: (f.start, -f.end)):
        depth = finding.layers.count("base64")
        if not depth or finding.end > max_ends.get((finding.kind, depth), 0):
            max_ends[finding.kind, depth] = finding.end
            yield finding


def redact(text: str, placeholder: str = PLACEHOLDER) -> str:
    """Replace each secret, or group of overlapping secrets, with `placeholder`."""
    parts, end = [], 0
    for finding in find_secrets(text):
        if finding.start >= end:
            parts += [text[end : finding.start], placeholder]
        end = max(end, finding.end)
    return "".join([*parts, text[end:]])


def scan_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each row's full text and return `doc_id` and `spans`, one `Finding` struct per secret.

    Offsets are in code points and end-exclusive. An assignment's span covers its value, or starts
    at the key name if `whole_matches` is set. `layers` is empty for plaintext secrets. Null and
    empty texts have no spans. Rows are scanned independently, so null and duplicate ids pass
    through and empty input produces empty output. Other columns are ignored.
    """
    fields = zip(Finding._fields, (pa.string(), pa.int64(), pa.int64(), pa.string()))
    spans_type = pa.list_(pa.struct(list(fields)))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (find_secrets(text, whole_matches) for text in to_python(texts)), spans_type
        )

    spans = map_texts(text_column, SPANS_SCHEMA, scan_batch)
    return documents.select(col(id_column).alias("doc_id"), spans.alias("spans"))


def redacted_text(text_column: str, placeholder: str = PLACEHOLDER) -> Column:
    """Redact secrets in a text column. Nulls and texts without secrets are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (redact(text, placeholder) for text in to_python(texts)), pa.string()
        )

    return when(
        col(text_column).isNotNull(), map_texts(text_column, "string", redact_batch)
    )
