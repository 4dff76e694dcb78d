"""Licence scan: matching statistics of documents against licence wording.

All phrases and notices go into one generalised suffix automaton over words. A
document's words are streamed through it, which gives at every word the longest
run ending there that occurs in any licence text. Phrases are read off these
runs directly. Long runs are chained along a notice, and a notice counts as
found where a chain covers most of it, so changed names or dropped words do no
harm. Only stretches whose word pairs all occur in licence texts are streamed:
no other word can belong to a run of two or more.

Null, empty and wordless texts have no words and no labels. Repeated rows give
repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm import words as W
from flowsieve.llm.license_texts import NOTICES, PHRASES
from flowsieve.llm.setup import prepare

#: Shortest run, in words, that takes part in a chain.
LEAST_RUN = 3
#: Most words between two runs of a chain, in the document.
MOST_GAP = 30
#: Share of a notice's words that a chain must cover.
LEAST_COVER = 0.75


class LicenseAutomaton:
    """Generalised suffix automaton of word sequences, given as lists of word hashes."""

    def __init__(self, phrases: list[list[int]], notices: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, set[int]]] = [{}]  # notice: where runs of this state end in it
        for number, sequence in enumerate(notices + phrases):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                if number < len(notices):
                    self.places[last].setdefault(number, set()).add(at + 1)
        order = sorted(range(1, len(self.next)), key=lambda s: self.length[s])
        for state in reversed(order):
            for notice, ends in self.places[state].items():
                self.places[self.link[state]].setdefault(notice, set()).update(ends)
        #: For each state the (size, number) of phrases that its longest run ends with.
        self.ends: list[tuple[tuple[int, int], ...]] = [()] * len(self.next)
        own_ends: dict[int, list[tuple[int, int]]] = {}
        for number, sequence in enumerate(phrases):
            state = 0
            for word in sequence:
                state = self.next[state][word]
            own_ends.setdefault(state, []).append((len(sequence), number))
        for state in order:
            self.ends[state] = (*self.ends[self.link[state]], *own_ends.get(state, ()))

    def _new(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.places.append({})
        return len(self.next) - 1

    def _split(self, state: int, target: int, word: int) -> int:
        """The state of exactly the runs that are one word longer than those of ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        fresh = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = fresh
            last = self.link[last]
        if last >= 0:
            self.link[fresh] = self._split(last, self.next[last][word], word)
        return fresh

    def statistics(self, sequence: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest run that ends at each word."""
        state = length = 0
        for word in sequence:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length


def _hashes(texts: list[str]) -> list[list[int]]:
    data, borders = W.text_bytes(pa.array(texts))
    words = W.split_words(data, borders, W.NOT_ALPHANUMERIC)
    return [words.hash[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]


def _chains(runs: list[tuple[int, int, dict[int, set[int]]]], sizes: list[int]) -> list[tuple[int, int, int, float]]:
    """Notices that chained runs (document start, stop, places) cover: (notice, start, stop, share covered)."""
    found, current = [], {}
    for start, stop, places in runs:
        for notice, ends in places.items():
            chain = current.get(notice)
            # Where a notice repeats the run's words, the run belongs to the first place after those that the chain has covered.
            after = [end for end in ends if chain and end - (stop - start) >= chain[2]]
            if after and start - chain[1] <= MOST_GAP:
                chain[1], chain[2], chain[3] = stop, min(after), chain[3] + stop - start
            else:
                chain = current[notice] = [start, stop, min(ends), stop - start]
                found.append((notice, chain))
    return [(notice, c[0], c[1], c[3] / sizes[notice]) for notice, c in found if c[3] >= LEAST_COVER * sizes[notice]]


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licences named or quoted in every document.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (their least and greatest start), base_labels (of phrases) and
    labels (of phrases and notices), comma-joined, score (1 for a phrase, else
    the covered share of the best notice, else 0) and spans (label, start and
    stop in words, score) of the notices.
    """
    prepare(docs)
    phrase_labels = list(phrases.values())
    phrase_words, notice_words = _hashes(list(phrases)), _hashes([text for _, text in notices])
    automaton = LicenseAutomaton(phrase_words, notice_words)
    sizes = [len(words) for words in notice_words]
    step = np.uint64(0x9E3779B97F4A7C15)
    pairs = np.unique(np.concatenate([np.array(s[:-1], np.uint64) * step + np.array(s[1:], np.uint64)
                                      for s in phrase_words + notice_words]))

    def judge(hashes: np.ndarray, known: np.ndarray) -> tuple:
        places, spans = [], []
        if known.any():
            edges = np.flatnonzero(np.diff(np.concatenate(([0], known.astype(np.int8), [0]))))
            runs = []
            for first, past in zip(edges[::2].tolist(), edges[1::2].tolist()):
                stretch = hashes[first:past + 1].tolist()
                before = (0, 0)
                for at, (state, length) in enumerate(automaton.statistics(stretch), first):
                    places += [(at + 1 - size, phrase) for size, phrase in automaton.ends[state] if size <= length]
                    if length <= before[1] and before[1] >= LEAST_RUN:
                        runs.append((at - before[1], at, automaton.places[before[0]]))
                    before = state, length
                if before[1] >= LEAST_RUN:
                    runs.append((past + 1 - before[1], past + 1, automaton.places[before[0]]))
            spans = [{"label": notices[n][0], "start": a, "stop": b, "score": min(1.0, s)}
                     for n, a, b, s in _chains(runs, sizes)]
        base = {phrase_labels[phrase] for _, phrase in places}
        starts = [start for start, _ in places]
        return (len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | {s["label"] for s in spans})),
                1.0 if places else max((s["score"] for s in spans), default=0.0), spans)

    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double, spans array<struct<label:string,start:long,stop:long,score:double>>")
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(),
             pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]))]
    names = [field.split()[0] for field in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = W.text_bytes(batch.column(1))
            for lo, hi in W.groups(borders):
                words = W.split_words(data, borders[lo:hi + 1], W.NOT_ALPHANUMERIC)
                known = np.isin(words.hash[:-1] * step + words.hash[1:], pairs)
                rows = [judge(words.hash[a:b], known[a:max(a, b - 1)]) for a, b in zip(words.first[:-1], words.first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(words.counts.astype(np.int64))]
                    + [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)
