"""Rule-based licence detection using sentence matching.

Each text is split into sentences, which are normalised and mapped to the identifiers of known
licence sentences. Ordered rules then match the identifier sequence. Layout and comment markers do
not affect the result, but a missing, added or reordered clause does. See German, Manabe and Inoue,
"A sentence-matching method for automatic license identification of source code files" (2010).

A false "permissive" is the costliest error, so anything unrecognised is treated conservatively: an
unexpected sentence inside a notice, unexpected words inside a known sentence, a right removed from
a grant, or legal wording elsewhere.

Native Spark string matching prefilters the documents that could contain a licence sentence, so only
their texts are sent to Python. No shuffle is required.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.batches import map_batches, python_values
from starmill.llm.corpus import text_bytes, with_struct_fields
from starmill.llm.licence_rules import (
    CATEGORIES,
    CUE_WORDS,
    LEGAL_WORDING,
    NEUTRAL,
    OPEN_ENDED,
    PROHIBITION,
    RESTRICTING_WORDS,
    RIGHTS,
    RULES,
    SENTENCES,
    WORDING,
    Rule,
)

UNKNOWN = "unknown"
PROHIBITED = "prohibition"
PROSE = "prose"
# Tokens that delimit alternative licences (an OR expression) in an identifier sequence.
_OPEN, _OR, _CLOSE = _SYNTAX = ("(", "or", ")")
# These precede a notice, so the text right after them is not yet considered part of it.
_OPENING_SENTENCES = ("copyright", "all-rights-reserved")

_COMMENT_MARKERS = re.compile(r"^[ \t/*#;%!<>=-]+", re.MULTILINE)
_LICENCE_FIELD = re.compile(
    r"(?:spdx-license-identifier:\s*|^licen[cs]e: *)(\S.*)", re.MULTILINE
)
_OPERATORS = re.compile(
    r"([()]|(?<!\S)(?:and|with|or(?! later| any later| \(at your))(?!\S))"
)
# Do not split on a single line break, or a full stop after an initial or abbreviation like "Inc".
_SENTENCE_END = re.compile(
    r"[.!?](?<!\b[a-z]\.)(?<!\bco\.)(?<!\binc\.)(?<!\bltd\.)(?<!\bcorp\.)[\"')]*\s|\n\r?\n"
)
_NUMBERING = re.compile(r"[a-z]?|[\d.]+|[ivx]+")
_NORMALISATION_RULES = (
    # Strip permissive licence URLs, which add no information to the surrounding notice.
    (re.compile(r"https?://(?:www\.)?(?:apache\.org/licenses|unlicense\.org)\S*"), " "),
    (re.compile(r"(?<=\d)\+"), " or later"),
    (re.compile(r"(?:[^\w.]|_|(?<!\d)\.|\.(?!\d))+"), " "),
    (re.compile(r"licenc"), "licens"),
    (re.compile(r"(?:(?<=gpl)|^| )v(?:er)? ?(?=\d)"), " version "),
)
_FINDINGS_SCHEMA = (
    "licences array<string>, licence_category string, licence_sentences array<string>"
)
_FINDINGS_TYPE = pa.struct(
    {
        "licences": pa.list_(pa.string()),
        "licence_category": pa.string(),
        "licence_sentences": pa.list_(pa.string()),
    }
)


def _normalise(sentence: str) -> str:
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = pattern.sub(replacement, sentence)
    return sentence.strip()


class _Finding(NamedTuple):
    licence: str | None
    category: str


def _get_strictest_category(findings: Iterable[_Finding]) -> str:
    return min(
        (finding.category for finding in findings),
        key=CATEGORIES.index,
        default=UNKNOWN,
    )


def _get_licence_names(findings: Iterable[_Finding]) -> list[str]:
    return sorted({finding.licence for finding in findings if finding.licence})


def _select_most_permissive(
    options: Sequence[Sequence[_Finding]],
) -> Sequence[_Finding]:
    """Combine alternative licences into an OR finding with the most permissive option's category."""
    if len(options) == 1:
        return options[0]
    names = (
        " AND ".join(_get_licence_names(option)) or "LicenseRef-Unknown"
        for option in options
    )
    most_permissive = max(map(_get_strictest_category, options), key=CATEGORIES.index)
    return [_Finding(f"({' OR '.join(names)})", most_permissive)]


def _compile_sequence_pattern(sequence: str) -> re.Pattern:
    steps = []
    for names, quantifier in re.findall(r"([^\s?*]+)([?*]?)", sequence):
        steps.append(
            f"(?:<(?:{'|'.join(map(re.escape, names.split('|')))})>){quantifier}"
        )
    return re.compile("".join(steps))


def _clause_order(rules: Sequence[Rule]) -> set[tuple[str, str]]:
    """Return the (earlier, later) pairs of sentence identifiers that occur in the same notice."""
    notices = (
        [step.rstrip("?") for step in rule.sequence.split() if "*" not in step]
        for rule in rules
    )
    return {
        pair
        for steps in notices
        for pair in combinations(steps, 2)
        if pair[0] not in _OPENING_SENTENCES
    }


def _get_sentence_kind(identifier: str) -> str:
    return re.sub(r"^(under|title)-.*", r"\1", identifier)


def _gap_changes_meaning(gap: str, prev_id: str, next_id: str) -> bool:
    """Return whether unmatched words before, between or after known phrases change their meaning.

    Free text is allowed at the start of a sentence and after an open-ended phrase, as long as it
    contains no restricting words.
    """
    allowed = {
        word
        for name in (prev_id, next_id)
        for word in WORDING.get(_get_sentence_kind(name), "").split()
    }
    unexpected = {
        word
        for word in gap.split()
        if word not in allowed and not _NUMBERING.fullmatch(word)
    }
    return bool(
        unexpected & RESTRICTING_WORDS
        if not prev_id or _get_sentence_kind(prev_id) in OPEN_ENDED
        else unexpected
    )


def _withholds_rights(identifier: str, unmatched_words: set[str]) -> bool:
    """Return whether the words around a known phrase list some, but not all, of its rights."""
    rights = set(RIGHTS.get(identifier, "").split())
    return bool(rights & unmatched_words and rights - unmatched_words)


def _resolve_category(findings: Iterable[_Finding], identifiers: Sequence[str]) -> str:
    """Return the strictest category, or ``unknown`` for a copyleft notice with a prohibition.

    Full copyleft licence texts contain prohibitions of their own, but their short notices do not.
    """
    category = _get_strictest_category(findings)
    has_extra_restriction = PROHIBITED in identifiers and "title" not in map(
        _get_sentence_kind, identifiers
    )
    return UNKNOWN if category == "copyleft" and has_extra_restriction else category


class RuleSet:
    """Sentence patterns, licence rules and cue words. Every known sentence must contain a cue."""

    def __init__(
        self,
        sentences: Mapping[str, str] = SENTENCES,
        rules: Sequence[Rule] = RULES,
        cues: Sequence[str] = CUE_WORDS,
    ) -> None:
        self.cues = cues
        self._identifiers = {f"s{index}": name for index, name in enumerate(sentences)}
        named_groups = (
            f"(?P<{group}>{sentences[name]})"
            for group, name in self._identifiers.items()
        )
        self._known = re.compile(rf"\b(?=\w)(?:{'|'.join(named_groups)})(?![\w.])")
        self._rules = [
            (rule, _compile_sequence_pattern(rule.sequence)) for rule in rules
        ]
        self._clause_order = _clause_order(rules)

    def _identify(self, sentence: str) -> list[str]:
        """Map a whole sentence to identifiers, or to an empty list if it is not about licensing."""
        normalised, identifiers, prev_id, position = _normalise(sentence), [], "", 0
        for match in self._known.finditer(normalised):
            name = self._identifiers[match.lastgroup]
            identifiers += [UNKNOWN] * _gap_changes_meaning(
                normalised[position : match.start()], prev_id, name
            )
            identifiers.append(name)
            prev_id, position = name, match.end()
        if identifiers:
            unmatched_words = set(self._known.sub(" ", normalised).split())
            omits_rights = any(
                _withholds_rights(name, unmatched_words) for name in set(identifiers)
            )
            return identifiers + [UNKNOWN] * (
                omits_rights or _gap_changes_meaning(normalised[position:], prev_id, "")
            )
        if re.search(LEGAL_WORDING, normalised):
            return [PROHIBITED if re.search(PROHIBITION, normalised) else UNKNOWN]
        return []

    def _identify_expression(self, expression: str) -> list[str]:
        """Parse a licence expression, which may use AND, OR and WITH, into identifiers."""
        identifiers, depth, prev_token = [], 0, ""
        for token in filter(None, map(str.strip, _OPERATORS.split(expression))):
            depth += (token == _OPEN) - (token == _CLOSE)
            if depth < 0:
                break
            if token in _SYNTAX:
                identifiers.append(token)
            elif prev_token == "with":
                # A licence exception only relaxes conditions. Any other WITH clause may add some.
                identifiers += (
                    [] if re.search("exception|syscall-note", token) else [UNKNOWN]
                )
            elif token not in ("and", "with") and _normalise(token):
                identifiers += self._identify(f"license {token}")
            prev_token = token
        if not depth and _OR in identifiers:
            return [_OPEN, *identifiers, _CLOSE]
        return [name for name in identifiers if name not in _SYNTAX] + [UNKNOWN] * bool(
            depth
        )

    def _read(self, sentence: str) -> list[str]:
        if not any(cue in sentence for cue in self.cues):
            return []
        field_match = _LICENCE_FIELD.fullmatch(sentence.strip())
        return (
            self._identify_expression(field_match[1])
            if field_match
            else self._identify(sentence)
        )

    def sentences(self, text: str) -> Iterator[str]:
        """Yield a text's sentence identifiers in order, or nothing if none is about licensing.

        A run of unrelated sentences yields ``unknown`` inside a notice, ``prose`` between notices.
        """
        cleaned_text = _LICENCE_FIELD.sub(
            r"\n\n\g<0>\n\n", _COMMENT_MARKERS.sub("", text.lower())
        )
        sentences = _SENTENCE_END.split(cleaned_text)
        identifiers_per_sentence = list(map(self._read, sentences))
        if not any(identifiers_per_sentence):
            return
        prev_id, has_gap = None, False
        for sentence, identifiers in zip(sentences, identifiers_per_sentence):
            if identifiers:
                if has_gap and prev_id:
                    yield (
                        UNKNOWN
                        if (prev_id, identifiers[0]) in self._clause_order
                        else PROSE
                    )
                yield from identifiers
                prev_id, has_gap = identifiers[-1], False
            elif re.search(PROHIBITION, normalised := _normalise(sentence)):
                yield PROHIBITED
            elif not _NUMBERING.fullmatch(normalised):
                has_gap = True

    def _apply_rules(self, identifiers: Iterable[str]) -> Iterator[_Finding]:
        remaining = "".join(f"<{name}>" for name in identifiers)
        for rule, pattern in self._rules:
            remaining, n_matches = pattern.subn("|", remaining)
            if n_matches:
                yield _Finding(rule.licence, rule.category)
        if set(re.findall("<(.*?)>", remaining)) - NEUTRAL - {PROSE}:
            yield _Finding(None, UNKNOWN)

    def _findings(self, identifiers: Sequence[str]) -> list[_Finding]:
        # One stack entry per nesting level, holding the findings for each of its OR options.
        stack: list[list[list[_Finding]]] = [[[]]]
        for is_syntax, tokens in groupby(identifiers, _SYNTAX.__contains__):
            if not is_syntax:
                stack[-1][-1] += self._apply_rules(tokens)
                continue
            for token in tokens:
                if token == _OPEN:
                    stack.append([[]])
                elif token == _OR:
                    stack[-1].append([])
                else:
                    options = stack.pop()
                    stack[-1][-1] += _select_most_permissive(options)
        return stack[0][0]

    def recognise(self, text: str) -> tuple[list[str], str, list[str]]:
        """Return a text's licences, their most restrictive category and its sentence identifiers."""
        identifiers = list(self.sentences(text))
        findings = self._findings(identifiers)
        if not _get_licence_names(findings) and not (
            identifiers and re.search(LEGAL_WORDING, text.lower())
        ):
            return [], "none", []
        return (
            _get_licence_names(findings),
            _resolve_category(findings, identifiers),
            identifiers,
        )


def scan_licences(docs: DataFrame, book: RuleSet | None = None) -> DataFrame:
    """Add ``licences``, ``licence_category`` and ``licence_sentences`` columns to each document.

    Licences are deduplicated and sorted, and alternatives form a single entry such as ``(A OR B)``.
    The category is that of the most restrictive licence. It is ``unknown`` if some terms match no
    rule, even alongside a permissive licence, and ``none`` if there is no legal wording, as in null
    or empty text. Notices are detected at any position, regardless of text length. Rows are scanned
    independently, existing columns with these names are overwritten, and empty input returns no rows.
    """
    book = book or RuleSet()

    def has_cue(text: Column) -> Column:
        return reduce(operator.or_, (text.contains(cue) for cue in book.cues))

    def recognise_licences(texts: pa.Array) -> pa.Array:
        results = [
            book.recognise(text.decode(errors="replace"))
            for text in python_values(texts)
        ]
        return pa.array(results, _FINDINGS_TYPE)

    candidate_text = F.when(F.exists(F.array(F.lower("text")), has_cue), F.col("text"))
    return with_struct_fields(
        docs,
        map_batches(text_bytes(candidate_text), recognise_licences, _FINDINGS_SCHEMA),
    )
