"""Language identification by cross-parsing.

For each language a suffix automaton holds the words of some labelled texts. A
text is parsed with each automaton into phrases: the longest stretches, within
words, that the language's sample contains. Each phrase costs the logarithm of
the sample's size, and the language with the least total wins. Words are parsed
between blanks, so equal words cost the same and are parsed once per task.

The sample is bounded: per language at most ``SAMPLE_DOCUMENTS`` texts, chosen by
hash, and of each the ``SAMPLE_CHARACTERS`` characters in its middle. Every text
to judge is read whole.

Null texts and texts without a letter get ``und``, as does everything when no
labelled text exists. Equal totals go to the first language in alphabetical
order. Repeated rows get equal results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm import words as W
from flowsieve.llm.setup import prepare

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 32
SAMPLE_CHARACTERS = 20_000
#: Most words whose costs a task remembers; it starts afresh when full.
REMEMBERED_WORDS = 1_000_000


class SuffixAutomaton:
    """All substrings of a text, as the transitions of each state by character."""

    def __init__(self, text: str):
        self.follow: list[dict[str, int]] = [{}]
        follow, link, length, last = self.follow, [-1], [0], 0
        for letter in text:
            fresh = len(link)
            follow.append({})
            link.append(0)
            length.append(length[last] + 1)
            state = last
            while state >= 0 and letter not in follow[state]:
                follow[state][letter] = fresh
                state = link[state]
            if state >= 0:
                target = follow[state][letter]
                if length[target] != length[state] + 1:
                    copy = len(link)
                    follow.append(dict(follow[target]))
                    link.append(link[target])
                    length.append(length[state] + 1)
                    link[target] = copy
                    while state >= 0 and follow[state].get(letter) == target:
                        follow[state][letter] = copy
                        state = link[state]
                    target = copy
                link[fresh] = target
            last = fresh

    def phrases(self, text: str) -> int:
        """Number of longest matches, each after the other, that make up the text."""
        follow, count = self.follow, 1
        start = state = follow[0]
        for letter in text:
            if letter in state:
                state = follow[state[letter]]
            else:
                count += 1
                state = follow[start[letter]] if letter in start else start
        return count


def letters(word: str) -> str:
    return "".join(filter(str.isalpha, word.lower()))


class Parsers:
    """Automata with the cost of a phrase, and the costs of the words met so far."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.automata = [(SuffixAutomaton(text), math.log2(len(text) + 2)) for _, text in samples]
        self.table = W.WordTable(REMEMBERED_WORDS)
        self.known = self.none = np.zeros((0, len(samples) + 1), np.float32)

    def costs(self, words: W.Words) -> np.ndarray:
        """Cost of each word in each language, and 1 if it has a letter."""
        hashes, first, each = np.unique(words.hash, return_index=True, return_inverse=True)
        number, fresh, emptied = self.table.number(hashes)
        if emptied:
            self.known = self.none
        whole, rows = words.data.tobytes(), []
        for start, end in zip(words.start[first[fresh]].tolist(), words.end[first[fresh]].tolist()):
            text = letters(whole[start:end].decode("utf-8", "replace"))
            rows.append([a.phrases(f" {text} ") * bits for a, bits in self.automata] + [1.0] if text else [0.0] * self.none.shape[1])
        if rows:
            self.known = np.concatenate((self.known, np.array(rows, np.float32)))
        return self.known[number[each]]


def learn_languages(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """Distinct words of the sampled texts per language, from rows with ``doc_id``, ``text`` and ``lang``."""
    rows = labelled.where("lang IS NOT NULL AND length(text) > 0")
    drawn = F.xxhash64("doc_id")
    chosen = (rows.groupBy("lang", F.pmod(drawn, F.lit(SAMPLE_DOCUMENTS)).alias("part"))
              .agg(F.min_by("doc_id", F.struct(drawn, "doc_id")).alias("doc_id")).select("lang", "doc_id"))
    # Bounded by the two constants for each language.
    found: dict[str, set[str]] = {}
    cut = F.length("text") > SAMPLE_CHARACTERS
    middle = F.expr(f"substring(text, greatest(0, length(text) - {SAMPLE_CHARACTERS}) DIV 2 + 1, {SAMPLE_CHARACTERS})")
    excerpts = rows.select("lang", "doc_id", middle.alias("text"), cut.alias("cut"))
    for row in excerpts.join(chosen, ["lang", "doc_id"], "left_semi").collect():
        words = row["text"].split()
        # An excerpt may begin and end within a word.
        words = words[1:-1] or words if row["cut"] else words
        found.setdefault(row["lang"], set()).update(filter(None, map(letters, words)))
    return tuple((lang, " " + " ".join(sorted(words)) + " ") for lang, words in sorted(found.items()) if words)


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """Returns doc_id, lang_pred and score: the winner's share if costs are read as code lengths."""
    prepare(docs)
    languages = np.array([lang for lang, _ in samples] + [UNDETERMINED], dtype=object)
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers = Parsers(shared.value)
        for batch in batches:
            data, borders = W.text_bytes(batch.column(1))
            for lo, hi in W.groups(borders):
                words = W.split_words(data, borders[lo:hi + 1], W.WHITE_SPACE)
                sums = np.concatenate((np.zeros((1, len(samples) + 1)), np.cumsum(parsers.costs(words), axis=0, dtype=np.float64)))
                totals = np.diff(sums[words.first], axis=0)
                lettered = totals[:, -1] > 0.5
                best, score = np.full(len(totals), len(samples)), np.zeros(len(totals))
                if samples:
                    least = totals[:, :-1].min(axis=1)
                    best = np.where(lettered, totals[:, :-1].argmin(axis=1), best)
                    score = np.where(lettered, 1 / np.exp2(np.maximum(least[:, None] - totals[:, :-1], -1000)).sum(axis=1), 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(languages[best], pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(judge, "doc_id long, lang_pred string, score double"))


def with_known_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents without those that have no letters to tell a language by; rows without a ``doc_id`` stay."""
    # When no language was learned, one that fits every text takes their place.
    samples = learn_languages(labelled) or (("any", ""),)
    rejected = identify_languages(docs, samples).where(F.col("lang_pred") == UNDETERMINED)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
