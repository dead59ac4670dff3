"""Language identification by segmentation-marginalised unigrams.

A language is a probability for each piece of a fixed public vocabulary. The probability of a word is the
sum over all ways to cut it into pieces, which a forward pass over its characters adds up; that of a text
is the product over its words. The piece probabilities are fitted by expectation maximisation, which
weighs all cuts of each word in the same way. Bytes are pieces too, so every word can be cut.

Words are runs of ASCII letters and characters beyond ASCII, in lower case. A run of more than
``LONGEST`` bytes is scored in parts. A null text, or one without a letter, is ``und`` with score 0.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidewater.llm.store import free_name
from tidewater.llm.words import chunks, prefix_sums, range_hashes, word_spans

UNKNOWN = "und"
LONGEST, PIECE_BYTES = 48, 12
SCALE = 8.0
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def read_pieces(model_file: str) -> list[bytes]:
    """Lower-case pieces of a public SentencePiece vocabulary, a leading space standing for the start of a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    pieces = {name.replace("▁", " ").lower().encode() for name in names}
    letters = (p for p in pieces if len(p) <= PIECE_BYTES and not _NO_LETTER[list(p.removeprefix(b" "))].any())
    return sorted({*letters, *(bytes([b]) for b in range(256))})


class Lattice:
    """Words as lattices of vocabulary pieces, all of one length and place found at once."""

    def __init__(self, pieces: list[bytes]):
        self.lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(self.lengths)
        keys = range_hashes(prefix_sums(np.frombuffer(b"".join(pieces), np.uint8)), ends - self.lengths, ends)
        self.ids = np.argsort(keys)
        self.keys = keys[self.ids]
        self.seen = np.zeros(1 << 21, bool)
        self.seen[keys >> np.uint64(43)] = True

    def edges(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(from, to, words, pieces)``: the piece that covers these places of each word, in order of ``from``."""
        sums, lengths, out = prefix_sums(data), end - start, []
        for at in range(int(lengths.max(initial=0))):
            for n in range(1, PIECE_BYTES + 1):
                words = np.flatnonzero(lengths >= at + n)
                if not len(words):
                    break
                keys = range_hashes(sums, start[words] + at, start[words] + at + n)
                known = self.seen[keys >> np.uint64(43)]
                words, keys = words[known], keys[known]
                place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                right = self.keys[place] == keys
                if right.any():
                    out.append((at, at + n, words[right], self.ids[place[right]]))
        return out


def forward(edges, lengths: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Scaled probability sums of all segmentations up to each place: word, place, language."""
    sums = np.zeros((len(lengths), int(lengths.max(initial=0)) + 1, chances.shape[1]))
    sums[:, 0] = 1
    for at, to, words, pieces in edges:
        sums[words, to] += sums[words, at] * chances[pieces]
    return sums


@dataclass
class LanguageModel:
    """Languages, the pieces of the vocabulary, and the probability of each piece in each language."""

    languages: list[str]
    pieces: list[bytes]
    chances: np.ndarray

    def __post_init__(self):
        self.lattice = Lattice(self.pieces)
        self.scaled = self.chances * SCALE ** self.lattice.lengths[:, None]

    def blocks(self, lengths: np.ndarray):
        width = max(1, 4_000_000 // ((int(lengths.max(initial=0)) + 1) * len(self.languages)))
        return (slice(i, i + width) for i in range(0, len(lengths), width))

    def score_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log probability of each word (a byte range that starts with a space) in each language."""
        out = np.zeros((len(start), len(self.languages)))
        for b in self.blocks(end - start):
            lengths = end[b] - start[b]
            sums = forward(self.lattice.edges(data, start[b], end[b]), lengths, self.scaled)
            out[b] = np.log(np.maximum(sums[np.arange(len(lengths)), lengths], 1e-300)) - lengths[:, None] * np.log(SCALE)
        return out

    def refit(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """One step of expectation maximisation on words that occur ``counts`` times in each language."""
        seen = np.full_like(self.chances, 1e-3)
        for b in self.blocks(end - start):
            lengths = end[b] - start[b]
            edges = self.lattice.edges(data, start[b], end[b])
            before = forward(edges, lengths, self.scaled)
            after = np.zeros_like(before)
            every = np.arange(len(lengths))
            after[every, lengths] = counts[b] / np.maximum(before[every, lengths], 1e-300)
            for at, to, words, pieces in reversed(edges):
                through = after[words, to] * self.scaled[pieces]
                after[words, at] += through
                np.add.at(seen, pieces, before[words, at] * through)
        return LanguageModel(self.languages, self.pieces, seen / seen.sum(0))

    def score_texts(self, texts: pa.Array, known: dict[str, np.ndarray]) -> np.ndarray:
        """Log probability of each text in each language. ``known`` keeps words already scored."""
        out = np.zeros((len(texts), len(self.languages)))
        for begin, end_row, data, offsets in chunks(pc.utf8_lower(texts)):
            start, end, first = word_spans(data, offsets, _NO_LETTER)
            if not len(start):
                continue
            if (end - start).max() > LONGEST:
                parts = -(-(end - start) // LONGEST)
                first = np.r_[0, np.cumsum(parts)][first]
                step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                start, last = np.repeat(start, parts) + step * LONGEST, np.repeat(end, parts)
                end = np.minimum(start + LONGEST, last)
            keys, one, which = np.unique(range_hashes(prefix_sums(data), start, end), return_index=True, return_inverse=True)
            if len(known.get("keys", ())) > 2_000_000:
                known.clear()
            old = known.get("keys", np.zeros(0, np.uint64))
            place = np.searchsorted(old, keys)
            new = np.ones(len(keys), bool)
            new[place < len(old)] = old[place[place < len(old)]] != keys[place < len(old)]
            if new.any():
                scores = self.score_words(*spaced(data, start[one[new]], end[one[new]]))
                known["scores"] = np.insert(known.get("scores", np.zeros((0, len(self.languages)))), place[new], scores, axis=0)
                known["keys"] = np.insert(old, place[new], keys[new])
            scores = known["scores"][np.searchsorted(known["keys"], keys)]
            rows = np.repeat(np.arange(end_row - begin), np.diff(first))
            for k in range(len(self.languages)):
                out[begin:end_row, k] = np.bincount(rows, scores[which, k], end_row - begin)
        return out


def spaced(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Copies of the byte ranges, each with a space in front, and where these start and end."""
    lengths = end - start + 1
    last = np.cumsum(lengths)
    source = np.arange(last[-1] if len(last) else 0) - np.repeat(last - lengths, lengths) + np.repeat(start, lengths) - 1
    out = data[np.maximum(source, 0)]
    out[last - lengths] = 32
    return out, last - lengths, last


def train_languages(labelled: DataFrame, model_file: str, text: str = "text", lang: str = "lang",
                    documents: int = 500, words: int = 20_000, steps: int = 4) -> LanguageModel | None:
    """Fit a model to labelled texts; None if no text has a label.

    About ``documents`` texts of each language are drawn by a hash of the text, and their ``words`` most
    frequent words learned from, equally frequent ones in the order of a hash. Both bounds hold whatever the size of the
    table. Longer words, and sentences written without spaces, are learned in parts.
    """
    labelled = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, documents / n))))
    drawn = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    parts = F.regexp_extract_all(F.lower("text"), F.lit(rf"[a-z\x{{80}}-\x{{10FFFF}}]{{1,{LONGEST // 4}}}"), F.lit(0))
    counts = drawn.select("lang", F.explode(parts).alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), F.xxhash64("word"), "word"))
    table = counts.withColumn("rank", rank).filter(F.col("rank") <= words).select("lang", "word", "count").toPandas()
    languages = sorted(sizes)
    vocabulary, at = np.unique(table["word"].to_numpy(str), return_inverse=True)
    weights = np.zeros((len(vocabulary), len(languages)))
    np.add.at(weights, (at, np.searchsorted(languages, table["lang"].to_numpy(str))), table["count"])
    pieces = read_pieces(model_file)
    even = np.full((len(pieces), len(languages)), 1 / len(pieces))
    model = LanguageModel(languages, pieces, even)
    ends = np.cumsum([len(w.encode()) for w in vocabulary], dtype=np.int64)
    data = spaced(np.frombuffer("".join(vocabulary).encode(), np.uint8), np.r_[0, ends[:-1]][: len(ends)], ends)
    for _ in range(steps):
        model = model.refit(*data, weights)
    return model


def default_vocabulary() -> str:
    """The multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_language(df: DataFrame, model: LanguageModel | None, text: str = "text", lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the most likely language of each whole text and its share among the known ones (0 to 1)."""
    at = df.columns.index(text)
    schema = StructType([*df.schema.fields, StructField(lang_pred, StringType()), StructField(score, DoubleType())])
    state = model and (model.languages, model.pieces, model.chances)

    def label(batches):
        own, known = state and LanguageModel(*state), {}
        for batch in batches:
            texts = batch.column(at)
            best, share = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if own and lettered.any():
                logs = own.score_texts(texts, known)
                top = logs.argmax(1)
                odds = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
                best[lettered], share[lettered] = np.array(own.languages, object)[top[lettered]], odds[lettered]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(share)], names=schema.names)

    return df.mapInArrow(label, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, by id, that no model learns from; a null id is among them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def in_known_language(df: DataFrame, model: LanguageModel | None, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents whose language is known with a score of at least ``least``, with the columns they came with.

    Without a model no language is known, and all documents with letters stay.
    """
    if model is None:
        return df.filter(F.rlike(F.col(text), F.lit(r"\pL")))
    lang_pred, score = free_name(df, "lang_pred"), free_name(df, "lang_score")
    return with_language(df, model, text, lang_pred, score).filter(F.col(score) >= least).select(*df.columns)
