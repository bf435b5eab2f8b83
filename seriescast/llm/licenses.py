"""License detection using templates with optional and variable regions, compiled into word-level automata.

``<<beginOptional>>...<<endOptional>>`` marks optional text and can be nested.
``<<var;name="...";match="...">>`` matches up to ``MAX_REGION_WORDS`` words against a regex. All other text is mandatory
and must match word for word. A template must start with literal text, which may be optional.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from seriescast.llm.corpus import expand_struct
from seriescast.llm.license_templates import KEY_PHRASES, LICENSE_TEMPLATES
from seriescast.llm.tasks import decoded, apply_text_udf, split_text_chunks

MAX_REGION_WORDS = 20

# Words are runs of digits, ASCII letters and non-ASCII bytes. Only A-Z are lowercased.
_SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_CASE_FOLD_TABLE = _SEPARATOR.sub(b" ", bytes(range(256))).lower()
_RESULT_SCHEMA = """
    n_words long,
    licenses array<struct<label string, first_word long, last_word long, fields map<string, string>>>,
    license_share double
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = (*KEY_PHRASES, *LICENSE_TEMPLATES),
) -> DataFrame:
    """Add ``n_words``, ``licenses`` and ``license_share``, the fraction of words covered by a match.

    ``templates`` holds ``(label, markup)`` pairs. ``licenses`` lists every match in text order, with its zero-based
    first and last word positions and the text captured by its variable regions. When matches of the same template are
    nested, only the outermost is reported. Null text has zero words. Rows are scanned independently, regardless of id.
    """
    automata = [Automaton(label, markup) for label, markup in templates]
    mandatory_words = frozenset().union(
        *(automaton.mandatory for automaton in automata)
    )

    def scan_text(text: bytes) -> tuple[int, list[Match], float]:
        n_words, seen_words = 0, set()
        for words in _words(text):
            n_words += len(words)
            seen_words |= mandatory_words.intersection(words)
        candidates = (
            automaton for automaton in automata if automaton.mandatory <= seen_words
        )
        matches = [
            match
            for automaton in candidates
            for match in automaton.find(chain.from_iterable(_words(text)))
        ]
        matches.sort(key=lambda match: (match.first_word, match.last_word, match.label))
        return n_words, matches, _count_covered_words(matches) / max(n_words, 1)

    return expand_struct(docs, apply_text_udf(scan_text, _RESULT_SCHEMA))


class Match(NamedTuple):
    """A span of words that matches a template."""

    label: str
    first_word: int
    last_word: int
    fields: dict[str, str]


class VariableRegion(NamedTuple):
    """A named template placeholder whose text must match a regex."""

    name: str
    pattern: re.Pattern


class Automaton:
    """A word-level NFA. Each step is a literal word, a variable region, or the target index of an epsilon transition."""

    def __init__(self, label: str, markup: str):
        self.label, self.mandatory = label, set()
        self.steps: list[bytes | VariableRegion | int] = []
        optional_stack = []
        for i, part in enumerate(re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)):
            if i % 2 == 0:
                words = part.encode().translate(_CASE_FOLD_TABLE).split()
                self.steps += words
                self.mandatory.update(() if optional_stack else words)
            elif part.startswith("beginOptional"):
                optional_stack.append(len(self.steps))
                self.steps.append(0)
            elif part == "endOptional" and optional_stack:
                self.steps[optional_stack.pop()] = len(self.steps)
            elif part.startswith("var;"):
                attrs = dict(re.findall(r'(\w+)="(.*?)"(?:;|$)', part, flags=re.DOTALL))
                self.steps.append(
                    VariableRegion(
                        attrs.get("name", ""),
                        re.compile(attrs.get("match", ".+"), re.IGNORECASE),
                    )
                )
            else:
                raise ValueError(
                    f"Template {label!r} has unexpected markup <<{part}>>."
                )
        if optional_stack or not self.mandatory:
            raise ValueError(
                f"Template {label!r} must close its optional regions and have mandatory wording."
            )
        self._enter(initial_threads := {}, 0, 0, (), {})
        self.openers = {self.steps[state] for state, _, _ in initial_threads}
        if any(isinstance(step, VariableRegion) for step in self.openers):
            raise ValueError(
                f"Template {label!r} must begin with wording, not with a replaceable region."
            )

    def find(self, words: Iterable[bytes]) -> list[Match]:
        """Return all matches not contained in another match, in a single pass over the words."""
        threads, matches = {}, []
        for position, word in enumerate(words):
            if word in self.openers:
                self._enter(threads, 0, position, (), {})
            elif not threads:
                continue
            current_threads, threads = threads, {}
            for (state, start, region_words), fields in current_threads.items():
                step = self.steps[state]
                if step == word:
                    self._enter(threads, state + 1, start, (), fields)
                elif (
                    isinstance(step, VariableRegion)
                    and len(region_words) < MAX_REGION_WORDS
                ):
                    self._enter(threads, state, start, (*region_words, word), fields)
            for accepted in sorted(
                (thread for thread in threads if thread[0] == len(self.steps)),
                reverse=True,
            ):
                while matches and matches[-1].first_word >= accepted[1]:
                    matches.pop()
                matches.append(
                    Match(self.label, accepted[1], position, threads.pop(accepted))
                )
        return matches

    def _enter(
        self,
        threads: dict,
        state: int,
        start: int,
        region_words: tuple[bytes, ...],
        fields: dict[str, str],
    ) -> None:
        """Add threads for ``state`` and its epsilon closure, the states reachable without consuming a word."""
        step = self.steps[state] if state < len(self.steps) else None
        if isinstance(step, int):
            self._enter(threads, state + 1, start, (), fields)
            self._enter(threads, step, start, (), fields)
        elif (state, start, region_words) not in threads:
            threads[state, start, region_words] = fields
            if isinstance(step, VariableRegion) and step.pattern.fullmatch(
                region_text := decoded(b" ".join(region_words))
            ):
                self._enter(
                    threads, state + 1, start, (), fields | {step.name: region_text}
                )


def _words(text: bytes) -> Iterator[list[bytes]]:
    return (
        chunk.translate(_CASE_FOLD_TABLE).split()
        for chunk in split_text_chunks(text, _SEPARATOR)
    )


def _count_covered_words(matches: list[Match]) -> int:
    n_covered, last_covered = 0, -1
    for match in matches:
        n_covered += max(match.last_word - max(last_covered, match.first_word - 1), 0)
        last_covered = max(last_covered, match.last_word)
    return n_covered
