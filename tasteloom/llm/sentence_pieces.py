"""SentencePiece encoding with a streaming Viterbi search, and decoding.

The search keeps a sliding window of the boundaries where an incomplete piece may start, so the
window size is bounded by the longest piece. Each boundary has a backpointer along its best path.
Once all paths in the window converge on one boundary, the pieces before it are final, and are
emitted and released from memory.

In a unigram model the best path has the highest total score. In a BPE model, whose scores are merge
ranks, it is the only path whose adjacent pieces are consistent with the merge rules. In both cases
the ids match the model's own output. The `sentencepiece` package is only used to load the model and
normalise the text.
"""

from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, size
from sentencepiece import SentencePieceProcessor

from tasteloom.llm.chunks import ChunkCache, token_boundary_pairs
from tasteloom.llm.merges import make_adjacency_check
from tasteloom.llm.texts import (
    map_texts,
    broadcast_tokenizer,
    to_struct_array,
    to_python,
)

SPACE_MARK = "▁"
# Subtracted from a unigram model's lowest piece score to score an unknown character.
UNKNOWN_PENALTY = 10.0

# Field indices of a boundary. It is a plain list because the search allocates one per character.
POSITION, PIECE, BACK, SCORE = range(4)
Boundary = list
Window = list[tuple[Boundary, str]]


class SentencePieceModel:
    """A unigram or BPE model without user-defined symbols."""

    def __init__(self, content: bytes):
        self.model = model = SentencePieceProcessor(model_proto=content)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        self.ids = {model.id_to_piece(i): array("i", [i]).tobytes() for i in normal_ids}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        # Intern the prefixes so that cached piece pairs share the same string objects.
        prefixes = {piece[: end + 1] for piece in self.ids for end in range(len(piece))}
        self.prefixes = dict(zip(prefixes, prefixes))
        self.byte_ids = [i for i in range(len(model)) if model.is_byte(i)]
        self.surfaces = pa.array(map(self._surface, range(len(model))), pa.binary())
        self.adds_space = model.normalize("a").startswith(SPACE_MARK)
        self.memo = ChunkCache(
            self._cuts(), lambda chunks: map(self._encode_chunk, chunks)
        )
        if all(score.is_integer() for score in self.scores.values()):
            self.may_follow = make_adjacency_check(self._merge_ranks())
            self.best_step = self._allowed_step
        else:
            self.best_step = self._likeliest_step

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        return self.memo(
            pa.array(map(self.model.normalize, to_python(texts)), pa.large_string())
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        surfaces = self.surfaces.take(ids.values).fill_null(b"")
        surfaces = pa.ListArray.from_arrays(ids.offsets, surfaces)
        texts = (
            raw.decode(errors="replace")
            for raw in to_python(pc.binary_join(surfaces, b""))
        )
        return pa.array(
            (text.removeprefix(" " * self.adds_space) for text in texts), pa.string()
        )

    def stream(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of a normalised text as soon as no later character can change it."""
        get_prefix = self.prefixes.get
        best_step = self.best_step
        committed = latest = [0, "", None, 0.0]
        window: Window = []
        for position, char in enumerate(characters, 1):
            window = [
                (start, prefix)
                for start, text in window
                if (prefix := get_prefix(text + char))
            ]
            window.append((latest, char))
            latest = best_step(window, position)
            common_ancestor = window[0][0]
            if common_ancestor is committed:
                continue
            for boundary, _ in window:
                while boundary is not common_ancestor:
                    if boundary[POSITION] > common_ancestor[POSITION]:
                        boundary = boundary[BACK]
                    else:
                        common_ancestor = common_ancestor[BACK]
            if common_ancestor is not committed:
                yield from _backtrack_pieces(common_ancestor)
                committed, common_ancestor[BACK] = common_ancestor, None
        yield from _backtrack_pieces(latest)

    def _allowed_step(self, window: Window, position: int) -> Boundary:
        # If no piece matches, the loop ends on the latest character, which becomes its own piece.
        for start, piece in window:
            if piece in self.ids and self.may_follow(start[PIECE], piece):
                break
        return [position, piece, start, 0.0]

    def _likeliest_step(self, window: Window, position: int) -> Boundary:
        candidates = (
            [
                position,
                piece,
                start,
                start[SCORE] + self.scores.get(piece, self.unknown_score),
            ]
            for start, piece in window
            if piece in self.scores or len(piece) == 1
        )
        return max(candidates, key=lambda candidate: candidate[SCORE])

    def _encode_chunk(self, chunk: str) -> bytes:
        encoded = []
        packed_unk_id = array("i", [self.model.unk_id()]).tobytes()
        for piece in self.stream(chunk):
            if piece in self.ids:
                encoded.append(self.ids[piece])
            elif self.byte_ids:
                encoded.append(
                    array("i", [self.byte_ids[byte] for byte in piece.encode()])
                )
            elif encoded[-1:] != [packed_unk_id]:
                encoded.append(packed_unk_id)
        return b"".join(encoded)

    def _cuts(self):
        can_split = token_boundary_pairs(self.ids)
        if not self.byte_ids:
            # Consecutive unknown characters share one id, so only split after a known character.
            can_split[
                [byte > 0x7F or chr(byte) not in self.ids for byte in range(256)]
            ] = False
        return can_split

    def _merge_ranks(self) -> dict[tuple[str, str], float]:
        return {
            (piece[:split], piece[split:]): -score
            for piece, score in self.scores.items()
            for split in range(1, len(piece))
            if all(
                len(part) == 1 or part in self.ids
                for part in (piece[:split], piece[split:])
            )
        }

    def _surface(self, piece_id: int) -> bytes:
        piece = self.model.id_to_piece(piece_id)
        if self.model.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if piece not in self.ids:
            return self.model.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()


def _backtrack_pieces(boundary: Boundary) -> list[str]:
    """Return the pieces between the last committed boundary and `boundary`."""
    pieces = []
    while boundary[BACK] is not None:
        pieces.append(boundary[PIECE])
        boundary = boundary[BACK]
    return pieces[::-1]


def encode_documents(
    documents: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each document, returning `doc_id`, piece `ids`, `n_tokens` and `round_trip`.

    `round_trip` indicates whether decoding reproduces the text. It is false when the model's
    normalisation is lossy, e.g. for a literal space mark. No BOS or EOS id is added. Null and empty
    texts produce no ids, and long texts are not truncated. Rows are processed independently, so
    null and duplicate document ids pass through, and empty input gives empty output. Other columns
    are ignored. Ties between paths are broken in favour of the longer last piece.
    """
    get_model = broadcast_tokenizer(SentencePieceModel, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_model().encode(texts)
        return to_struct_array(
            ids=ids, round_trip=pc.equal(get_model().decode(ids), texts)
        )

    encoded = map_texts(
        text_column, "struct<ids: array<int>, round_trip: boolean>", encode
    )
    return documents.select(
        col(id_column).alias("doc_id"), encoded.alias("encoded")
    ).select(
        "doc_id",
        "encoded.ids",
        size("encoded.ids").cast("bigint").alias("n_tokens"),
        "encoded.round_trip",
    )


def decoded_text(ids: Column | str, model_path: str) -> Column:
    """Decode a column of ids to text. Null lists count as empty; null and control ids are skipped.

    An id outside the model's vocabulary fails the job.
    """
    get_model = broadcast_tokenizer(SentencePieceModel, model_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return get_model().decode(id_lists)

    return decode(coalesce(ids, F.array().cast("array<int>")))
