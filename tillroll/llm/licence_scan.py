"""Detect licences by streaming texts through a suffix automaton of known templates and phrases."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.batches import ddl_to_arrow_schema, to_record_batch, split_batches
from tillroll.llm.licences import PHRASES, TEMPLATES
from tillroll.llm.suffix_automaton import SuffixAutomaton
from tillroll.llm.tables import text_or_empty

_BATCH_BYTES = 2**22
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_RESULT_SCHEMA = """doc_id long, n_words long, mentions array<struct<label: string, start: long>>,
    notices array<struct<label: string, start: long, end: long, coverage: double>>, score double"""


class _Match(NamedTuple):
    """A maximal run of words shared by a text and a template."""

    end: int
    template_end: int
    length: int


class _MatchChain(NamedTuple):
    """Matches that occur in the same order in the text and the template, spanning the text from `start` to `end`."""

    covered: int
    start: int
    end: int
    template_end: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_match: int = 4,
    max_gap: int = 25,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Find licence mentions and notices in each row's full `text`, without a shuffle.

    Words are runs of ASCII alphanumerics and non-ASCII code points. Only ASCII letters are lowercased. Returns:

    - `doc_id` and `n_words`
    - `mentions`: the `label` and starting word offset of each occurrence of the `phrases`
    - `notices`: the `label`, word span and `coverage` of each of the `templates` found in the text
    - `score`: the highest coverage of any template, from 0 to 1

    Runs of at least `min_match` words shared with a template are chained if they occur in the same order, at most
    `max_gap` words apart. This tolerates substituted names and small edits. Templates shorter than `min_match` must match
    in full. A chain counts as a notice if it covers at least `min_coverage` of its template. When notices overlap, the
    one with the highest count of covered minus missing words is kept, with ties broken by ascending label.

    Null text is treated as empty. Rows with null or duplicate ids each produce a result. Other columns are ignored.
    """
    if min_match < 1:
        raise ValueError("min_match must be positive")
    scanner = _LicenceScanner(templates, phrases, min_match, max_gap, min_coverage)
    schema = ddl_to_arrow_schema(_RESULT_SCHEMA)

    def scan_batches(batches):
        for batch in split_batches(batches, "content", _BATCH_BYTES):
            rows = zip(batch["doc_id"].to_pylist(), batch["content"].to_pylist())
            yield to_record_batch(
                [(doc_id, *scanner.scan(content)) for doc_id, content in rows], schema
            )

    contents = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("content")
    )
    return contents.mapInArrow(scan_batches, _RESULT_SCHEMA)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


class _LicenceScanner:
    """Matches templates and phrases with a single suffix automaton. Pattern ids number the templates first."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        phrases: Mapping[str, str],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        patterns = [*templates, *((label, phrase) for phrase, label in phrases.items())]
        sequences = [_words(text.encode()) for _, text in patterns]
        self._labels = [label for label, _ in patterns]
        self._sizes = list(map(len, sequences))
        self._n_templates = len(templates)
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._automaton = SuffixAutomaton(sequences)
        self._needed = [min(size, min_match) for size in self._sizes]
        self._lengths = sorted(set(self._needed) - {0}) or [min_match]

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple], float]:
        words, mentions, chains = _words(text), [], []
        for pattern_id, matches in self._matches(words).items():
            if pattern_id < self._n_templates:
                chains += ((pattern_id, chain) for chain in self._chains(matches))
            else:
                full_matches = (
                    match
                    for match in matches
                    if match.length == self._sizes[pattern_id]
                )
                mentions += (
                    (match.end - match.length, self._labels[pattern_id])
                    for match in full_matches
                )
        score = max(
            (chain.covered / self._sizes[pattern_id] for pattern_id, chain in chains),
            default=0.0,
        )
        return (
            len(words),
            [mention[::-1] for mention in sorted(mentions)],
            self._notices(chains, len(words)),
            score,
        )

    def _matches(self, words: Iterable[bytes]) -> dict[int, list[_Match]]:
        """Return each pattern's matches that meet its minimum length, merging consecutive hits on an alignment diagonal."""
        runs_by_diagonal = defaultdict(list)
        for end, max_length, state in self._automaton.matching_statistics(
            words, self._lengths[0]
        ):
            for length in self._lengths:
                if length > max_length:
                    break
                for pattern_id, template_end in self._automaton.ends[
                    self._automaton.suffix(state, length)
                ]:
                    if self._needed[pattern_id] == length:
                        runs = runs_by_diagonal[pattern_id, end - template_end]
                        extends_run = runs and runs[-1].end == end - 1
                        runs.append(
                            _Match(
                                end,
                                template_end,
                                runs.pop().length + 1 if extends_run else length,
                            )
                        )
        matches = defaultdict(list)
        for (pattern_id, _), runs in runs_by_diagonal.items():
            matches[pattern_id] += runs
        return matches

    def _chains(self, matches: list[_Match]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match."""
        active_chains = []
        for end, template_end, length in sorted(
            matches, key=lambda match: (match.end - match.length, match)
        ):
            active_chains = [
                chain
                for chain in active_chains
                if chain.end + self._max_gap >= end - length
            ]
            best = _MatchChain(length, end - length, end, template_end)
            for chain in active_chains:
                if (
                    added_words := min(
                        length, end - chain.end, template_end - chain.template_end
                    )
                ) > 0:
                    best = max(
                        best,
                        _MatchChain(
                            chain.covered + added_words, chain.start, end, template_end
                        ),
                    )
            active_chains.append(best)
            yield best

    def _notices(
        self, chains: list[tuple[int, _MatchChain]], n_words: int
    ) -> list[tuple[str, int, int, float]]:
        ranked = sorted(
            (
                self._sizes[pattern_id] - 2 * chain.covered,
                self._labels[pattern_id],
                chain.start,
                chain.end,
                coverage,
            )
            for pattern_id, chain in chains
            if (coverage := chain.covered / self._sizes[pattern_id])
            >= self._min_coverage
        )
        notices, notice_mask = [], bytearray(n_words)
        for _, label, start, end, coverage in ranked:
            if not any(notice_mask[start:end]):
                notice_mask[start:end] = b"\1" * (end - start)
                notices.append((label, start, end, coverage))
        return sorted(notices, key=lambda notice: notice[1])
