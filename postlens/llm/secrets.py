"""Detect credentials in text, including those recognizable only from a combination of parts.

A credential has up to three parts: an identifier, a secret and an endpoint. *Base* findings are
specific enough to report on their own. *Weak* candidates, such as a user name, a short password or
a host, are common in ordinary text, so each is reported only if an interval join finds a
complementary part nearby in the same scope. The join runs within a single document and needs no
shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Maximum gap in characters between parts of one credential. Characters inside other findings and
# candidates are not counted, so a long token does not separate the parts around it.
PROXIMITY_CHARS = 200

# A scope ends at a blank line or at a config file section header.
_SCOPE_BOUNDARY = re.compile(r"\n(?=[ \t\r]*\n|\[[^\[\]\n]+\][ \t\r]*\n)")

_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"(?P<value>[A-Za-z0-9+/_.=-]+)"
_ANY_VALUE = r"""(?P<value>[^\x00-\x20"',;]+)"""
_LOGIN = r"[A-Za-z0-9._~%!$&*+=-]+"
_HOST = r"(?P<value>[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](:[0-9]+)?)"


@dataclass(frozen=True)
class DetectionRule:
    """A regex with a ``value`` group, constraints on that value, and the roles required nearby.

    A rule with empty ``needs`` is a base rule and reports its whole match; a weak rule reports
    only its value. Patterns must use syntax supported by both Python and RE2.
    """

    name: str
    role: str
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    must_hold: tuple[str, ...] = ()

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of the leftmost non-overlapping matches whose value passes validation."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match["value"]
            if len(value) >= self.min_length and all(
                re.search(p, value) for p in self.must_hold
            ):
                yield match.span("value" if self.needs else 0)


RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}",
        8,
    ),
    DetectionRule("access", IDENTIFIER, r"(?P<value>AKIA[A-Z0-9]+)", 16),
    DetectionRule("hex", SECRET, r"(?P<value>[0-9a-f]{32,})"),
    DetectionRule(
        "user",
        IDENTIFIER,
        rf"(?i:user(_?name|_?id)?|login|account|client_?id|key_?id){_ASSIGNMENT}{_ANY_VALUE}",
        needs=(SECRET,),
    ),
    DetectionRule(
        "url_user", IDENTIFIER, rf"://(?P<value>{_LOGIN}):{_LOGIN}@", needs=(SECRET,)
    ),
    DetectionRule(
        "url_password", SECRET, rf"://{_LOGIN}:(?P<value>{_LOGIN})@", needs=(ENDPOINT,)
    ),
    DetectionRule(
        "password",
        SECRET,
        rf"(?i:pass(word|wd|phrase)?|pwd|secret|token|(api|access|private)_?key){_ASSIGNMENT}{_ANY_VALUE}",
        min_length=3,
        needs=(IDENTIFIER, ENDPOINT),
    ),
    DetectionRule(
        "random",
        SECRET,
        r"(?P<value>[A-Za-z0-9+/]{32,}={0,2})",
        needs=(IDENTIFIER,),
        must_hold=("[a-z]", "[A-Z]", "[0-9]"),
    ),
    DetectionRule(
        "url_host", ENDPOINT, rf"://({_LOGIN}(:{_LOGIN})?@)?{_HOST}", needs=(SECRET,)
    ),
    DetectionRule(
        "host",
        ENDPOINT,
        rf"(?i:host(name)?|server|endpoint){_ASSIGNMENT}{_ANY_VALUE}",
        needs=(SECRET,),
    ),
)
BASE_RULE_NAMES = tuple(rule.name for rule in RULES if not rule.needs)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "role": pa.string(),
        }
    )
)


class _RuleMatch(NamedTuple):
    start: int
    number: int
    end: int

    @property
    def kind(self) -> DetectionRule:
        return RULES[self.number]


def find_secrets(text: Column, max_gap: int = PROXIMITY_CHARS) -> Column:
    """Return all findings in a text as structs of ``kind``, ``start``, ``end`` and ``role``.

    Offsets are in code points, end-exclusive; findings are sorted by start, then by position in
    :data:`RULES`. Base findings may overlap. A weak candidate contained in a base finding with the
    same role is redundant and is dropped. A null or empty text yields an empty list.
    The result depends only on the text, which is scanned in full regardless of length.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        # Prefilter with RE2: it rejects most texts much faster than Python, but returns no offsets.
        rules_by_row = {}
        for rule_idx, rule in enumerate(RULES):
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.pattern)
            ).tolist():
                rules_by_row.setdefault(row, []).append(rule_idx)
        findings = [[]] * len(texts)
        for row, rule_indices in rules_by_row.items():
            findings[row] = _scan_text(texts[row].as_py(), rule_indices, max_gap)
        return pa.array(findings, _FINDINGS_TYPE)

    return scan_batch(text)


def redact(text: Column, findings: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each run of overlapping findings with ``marker``. Null text stays null."""

    def replace_spans(original: str | None, spans: list[dict]) -> str | None:
        pieces, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                pieces += [original[cursor : span["start"]], marker]
            cursor = max(cursor, span["end"])
        return "".join([*pieces, original[cursor:]]) if pieces else original

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return redact_batch(text, findings)


def _scan_text(text: str, rule_indices: Sequence[int], max_gap: int) -> list[tuple]:
    matches = sorted(
        _RuleMatch(start, i, end)
        for i in rule_indices
        for start, end in RULES[i].spans(text)
    )
    scope_bounds = [
        0,
        *(boundary.end() for boundary in _SCOPE_BOUNDARY.finditer(text)),
        len(text),
    ]
    findings = _filter_by_proximity(
        list(_drop_contained_matches(matches)), scope_bounds, max_gap
    )
    return [
        (match.kind.name, match.start, match.end, match.kind.role) for match in findings
    ]


def _drop_contained_matches(matches: Sequence[_RuleMatch]) -> Iterator[_RuleMatch]:
    base_end_by_role = {}
    for match in matches:
        base_end = base_end_by_role.get(match.kind.role, 0)
        if not match.kind.needs:
            base_end_by_role[match.kind.role] = max(base_end, match.end)
        if not match.kind.needs or match.end > base_end:
            yield match


def _filter_by_proximity(
    matches: Sequence[_RuleMatch], scope_bounds: Sequence[int], max_gap: int
) -> Iterator[_RuleMatch]:
    """Yield base matches, and weak ones with a nearby non-overlapping match of a required role."""
    roles = (IDENTIFIER, SECRET, ENDPOINT)
    starts = {
        role: [match.start for match in matches if match.kind.role == role]
        for role in roles
    }
    ends = {
        role: sorted(match.end for match in matches if match.kind.role == role)
        for role in roles
    }
    unmatched_offsets = _unmatched_char_offsets(matches)

    def iter_gaps(match: _RuleMatch, role: str) -> Iterator[int]:
        scope = bisect_right(scope_bounds, match.start)
        before = bisect_right(ends[role], match.start)
        after = bisect_left(starts[role], match.end)
        if before and ends[role][before - 1] >= scope_bounds[scope - 1]:
            yield unmatched_offsets[match.start] - unmatched_offsets[
                ends[role][before - 1]
            ]
        if after < len(starts[role]) and starts[role][after] < scope_bounds[scope]:
            yield unmatched_offsets[starts[role][after]] - unmatched_offsets[match.end]

    for match in matches:
        required_roles = match.kind.needs
        if not required_roles or any(
            gap <= max_gap for role in required_roles for gap in iter_gaps(match, role)
        ):
            yield match


def _unmatched_char_offsets(matches: Sequence[_RuleMatch]) -> dict[int, int]:
    """Map each match start and end to the number of preceding characters outside any match."""
    events = sorted(
        event for match in matches for event in ((match.start, 1), (match.end, -1))
    )
    offsets, previous, depth = {0: 0}, 0, 0
    for position, delta in events:
        offsets[position] = offsets[previous] + (0 if depth else position - previous)
        previous, depth = position, depth + delta
    return offsets
