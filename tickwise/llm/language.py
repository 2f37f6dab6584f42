"""Language identification by cross-parsing against labelled text.

A suffix automaton per language accepts every substring of that language's
sample. A text is cut, from left to right, into the longest phrases that occur
in the sample; the fewer phrases per character, the closer the text is to the
language. The language with the fewest phrases wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.words import in_pieces

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 24
SAMPLE_CHARS = 40_000
_USUAL_CHARS = (200, 20_000)
_SEGMENT = 512
_LANES = 1 << 16


def language_sample(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id"
) -> dict[str, str]:
    """Up to ``SAMPLE_DOCUMENTS`` texts per language, joined, in the order of a hash of the key.

    Texts of 200 to 20,000 characters come first; shorter and longer ones fill what they
    leave. At most ``SAMPLE_CHARS`` characters per language are learnt.
    """
    size = F.length(text)
    unusual = ~F.col("size").between(*_USUAL_CHARS)
    rank = Window.partitionBy("lang").orderBy(unusual, F.xxhash64("key"), "key", "size")
    chosen = (
        docs.where(F.col(lang).isNotNull() & (size > 0))
        .select(F.col(lang).alias("lang"), F.col(key).alias("key"), size.alias("size"))
        .withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= SAMPLE_DOCUMENTS)
        .collect()
    )
    if not chosen:
        return {}
    keys = {r.key for r in chosen if r.key is not None}
    rows = (
        docs.where(F.col(lang).isNotNull() & F.col(key).isin(sorted(keys)) & (size > 0))
        .select(F.col(lang).alias("lang"), F.col(key).alias("key"), F.substring(text, 1, SAMPLE_CHARS).alias("text"))
        .dropDuplicates(["lang", "key"])
        .collect()
    )
    samples: dict[str, str] = {}
    for r in sorted(rows, key=lambda r: (r.lang, str(r.key))):
        samples[r.lang] = (samples.get(r.lang, "") + "\n" + r.text)[:SAMPLE_CHARS]
    return samples


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Moves of the automaton that accepts all substrings of ``symbols``, as a flat table.

    Entry ``state * width + symbol`` is the next state. Where the phrase cannot go
    on, it is the state after starting anew with that symbol, negated, less one.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and symbol not in moves[p]:
            moves[p][symbol] = state
            p = link[p]
        if p >= 0:
            q = moves[p][symbol]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[state] = copy
                while p >= 0 and moves[p].get(symbol) == q:
                    moves[p][symbol] = copy
                    p = link[p]
        last = state
    restart = np.array([moves[0].get(s, 0) for s in range(width)], np.int32)
    table = np.tile(-restart - 1, (len(moves), 1))
    for state, out in enumerate(moves):
        for symbol, target in out.items():
            table[state, symbol] = target
    return table.reshape(-1)


class Parser:
    """Cross-parses texts against one automaton per language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        lower = {s: samples[s].lower() for s in self.languages}
        seen: dict[str, int] = {}
        for body in lower.values():
            for char in body:
                if char.isalpha():
                    seen[char] = seen.get(char, 0) + 1
        alphabet = sorted(seen, key=lambda c: (-seen[c], c))[:61]
        number = {c: k + 2 for k, c in enumerate(alphabet)}
        # 0: anything that is no letter; 1: a letter of no sample
        self.width = len(alphabet) + 2
        self.codes = np.zeros(0x110000, np.uint8)
        self.letters = np.zeros(0x110000, bool)
        for point in range(0x30000):
            char = chr(point)
            if char.isalpha():
                self.letters[point] = True
                self.codes[point] = number.get(char.lower(), 1)
        self.tables = [
            suffix_automaton(self._symbols(lower[s])[0].tolist(), self.width) for s in self.languages
        ]

    def _symbols(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of a text with runs of non-letters as one, and the characters they stand for."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.codes[points]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        return codes[keep], np.flatnonzero(keep)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text in each language, and the number of symbols of each text."""
        symbols, places = self._symbols("\n".join(texts))
        ends = np.cumsum([len(t) + 1 for t in texts])
        owner = np.searchsorted(ends, places, "right")
        sizes = np.bincount(owner, minlength=len(texts))[: len(texts)]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        pieces = -(-sizes // _SEGMENT)
        lane_text = np.repeat(np.arange(len(texts)), pieces)
        first = np.repeat(np.cumsum(pieces) - pieces, pieces)
        lane_start = starts[lane_text] + (np.arange(len(lane_text)) - first) * _SEGMENT
        lane_size = np.minimum(_SEGMENT, starts[lane_text + 1] - lane_start)
        order = np.argsort(-lane_size, kind="stable")
        lane_text, lane_start, lane_size = lane_text[order], lane_start[order], lane_size[order]
        out = np.zeros((len(texts), len(self.languages)))
        active = np.searchsorted(-lane_size, -np.arange(_SEGMENT), "left")
        for k, table in enumerate(self.tables):
            state = np.zeros(len(lane_text), np.int32)
            breaks = np.ones(len(lane_text), np.int32)
            for step in range(int(lane_size[0]) if len(lane_size) else 0):
                n = active[step]
                to = table[state[:n] * np.int32(self.width) + symbols[lane_start[:n] + step]]
                new = to >> 31
                breaks[:n] -= new
                state[:n] = to ^ new
            out[:, k] = np.bincount(lane_text, breaks, len(texts))
        return out, sizes

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is how much fewer phrases the winner needs than the next."""
        bodies = [t or "" for t in texts]
        labels = np.full(len(bodies), UNDETERMINED, object)
        scores = np.zeros(len(bodies))
        if not self.languages:
            return labels.tolist(), scores
        lettered = [bool(self.letters[np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32)].any()) for t in bodies]
        at, begin, total = [], 0, 0
        for i, text in enumerate([*bodies, ""]):
            if i == len(bodies) or total >= _LANES * 64:
                part = bodies[begin:i]
                if part:
                    at.append(self.phrases(part)[0])
                begin, total = i, 0
            total += len(text)
        counts = np.concatenate(at) if at else np.zeros((0, len(self.languages)))
        best = counts.argmin(1)
        ranked = np.sort(counts, 1)
        second = ranked[:, 1] if len(self.languages) > 1 else ranked[:, 0] * 2
        for i in np.flatnonzero(lettered):
            labels[i] = self.languages[best[i]]
            scores[i] = 1 - ranked[i, 0] / max(second[i], 1)
        return labels.tolist(), scores


def identify_languages(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from the whole text alone.

    ``samples`` has labelled text per language. A NULL text or one without a
    letter is ``und`` with score 0, as is every text if there are no samples.
    Between equally close languages the first by name wins, with score 0.
    Columns of the input named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    names = [*kept, "lang_pred", "lang_score"]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = None
        for batch in in_pieces(batches, kept.index(text)):
            parser = parser or Parser(samples)
            labels, scores = parser.predict(batch.column(kept.index(text)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(labels, pa.string()), pa.array(scores, pa.float64())], names
            )

    return docs.select(*kept).mapInArrow(label, f"{fields}, lang_pred string, lang_score double")
