"""Find licence statements, notices and full texts in documents.

Windows of words, which may begin anywhere in a text, are compared to licence
templates by the Dice coefficient of their sets of word pairs. A window is about
as long as the template. To reach the wanted similarity it must hold a certain
number of the template's pairs, so most templates are ruled out for the whole
text, and most of the text for the others, before any window is compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tripstar.llm.common import ship_package
from tripstar.llm.license_templates import Template, templates

LEAST_SIMILARITY = 0.8
# Lengths of the compared windows, as shares of the template's: copies may lack words or have more.
WINDOW_LENGTHS = (0.8, 1.0, 1.25)
WORD = re.compile(r"\w+")
PUNCTUATION = re.compile(r"[^\w\s]*")

Pair = tuple[str, str]


def word_pairs(text: str) -> list[Pair]:
    """Neighbouring words, with case and punctuation left out."""
    words = list(map(str.lower, WORD.findall(text)))
    return list(zip(words, words[1:]))


class Window(NamedTuple):
    """Pairs ``begin`` to ``end`` of a text, compared to a template. ``score`` is the
    number of common pairs less those that only one side has."""

    score: int
    begin: int
    end: int
    template: int


class LicenceTemplates:
    def __init__(self, named: list[Template], least: float = LEAST_SIMILARITY):
        self.least = least
        self.licences = [template.licence for template in named]
        self.lengths = [len(word_pairs(template.text)) for template in named]
        self.pairs = [set(word_pairs(template.text)) for template in named]
        self.needed = [{pair for phrase in template.needed for pair in word_pairs(phrase)} for template in named]
        # 2 * common / (common + size) bounds the coefficient.
        self.fewest = [math.ceil(len(pairs) * least / (2 - least) - 1e-9) for pairs in self.pairs]
        self.with_pair = defaultdict(list)
        for number, pairs in enumerate(self.pairs):
            for pair in pairs:
                self.with_pair[pair].append(number)
        self.known = set(self.with_pair)

    def stretches(self, pairs: list[Pair], number: int, length: int) -> Iterator[tuple[int, int]]:
        """The parts of a text where a window of ``length`` pairs can hold enough of the template's."""
        wanted, fewest = self.pairs[number], self.fewest[number]
        places = [place for place, pair in enumerate(pairs) if pair in wanted]
        begin = end = 0
        for first, last in zip(places, places[fewest - 1 :]):
            if last - first < length:
                if first > end:
                    if end:
                        yield begin, end
                    begin = first
                end = min(first + length, len(pairs))
        if end:
            yield begin, end

    def windows(self, pairs: list[Pair], number: int, length: int) -> Iterator[Window]:
        """The windows of ``length`` pairs that are similar enough to a template."""
        wanted, needed = self.pairs[number], self.needed[number]
        for begin, end in self.stretches(pairs, number, length):
            counts, size, common = Counter(), 0, 0
            width = min(length, end - begin)
            for place in range(begin, end):
                pair = pairs[place]
                if not counts[pair]:
                    size += 1
                    common += pair in wanted
                counts[pair] += 1
                if place >= begin + width:
                    gone = pairs[place - width]
                    counts[gone] -= 1
                    if not counts[gone]:
                        size -= 1
                        common -= gone in wanted
                if place >= begin + width - 1 and 2 * common >= self.least * (size + len(wanted)) and all(counts[pair] for pair in needed):
                    yield Window(3 * common - size - len(wanted), place - width + 1, place + 1, number)

    def scan(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """Licence, coefficient, begin and end of each passage that matches. Of those
        that overlap, the one with the highest score stays, ties to the first."""
        pairs = word_pairs(text)
        present = self.known.intersection(pairs)
        common = Counter(number for pair in present for number in self.with_pair[pair])
        possible = [n for n, count in common.items() if count >= self.fewest[n] and self.needed[n] <= present]
        if not possible:
            return
        lengths = {n: {max(1, round(share * self.lengths[n])) for share in WINDOW_LENGTHS} for n in possible}
        similar = [window for n in possible for length in lengths[n] for window in self.windows(pairs, n, length)]
        taken, chosen = bytearray(len(pairs)), []
        for window in sorted(similar, key=lambda window: (-window.score, *window[1:])):
            if 1 not in taken[window.begin : window.end]:
                taken[window.begin : window.end] = b"\1" * (window.end - window.begin)
                chosen.append(window)
        words = [word.span() for word in WORD.finditer(text)] if chosen else []
        for _, begin, end, number in sorted(chosen, key=lambda window: window.begin):
            wanted = self.pairs[number]
            inside = [place for place in range(begin, end) if pairs[place] in wanted]
            begin, end = inside[0], inside[-1] + 1
            held = set(pairs[begin:end])
            similarity = 2 * len(held & wanted) / (len(held) + len(wanted))
            yield self.licences[number], similarity, words[begin][0], PUNCTUATION.match(text, words[end][1]).end()


def scan_licences(docs: DataFrame, named: list[Template] | None = None) -> DataFrame:
    """One row for each licence statement, notice or full text: ``doc_id``, ``licence`` (an
    SPDX identifier), ``similarity``, and ``begin`` and ``end``, its place in the
    text in characters.

    Whole texts are read. Null and empty texts hold none, repeated rows are
    scanned each on their own, and other columns are ignored.
    """

    # Read here: in the workers the package is a zip file.
    wanted = named or templates()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LicenceTemplates(wanted)
        for batch in batches:
            rows = [(i, *found) for i, text in enumerate(batch.column("text")) for found in known.scan(text.as_py() or "")]
            owner, *columns = zip(*rows) if rows else [()] * 5
            types = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
            arrays = [batch.column("doc_id").take(pa.array(owner, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "licence", "similarity", "begin", "end"])

    ship_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, licence string, similarity double, begin long, end long")
