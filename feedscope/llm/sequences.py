"""Build packed token id sequences as input for a training job."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedscope.llm.packing import resolve_costs, pack_documents, piece_starts
from feedscope.llm.tables import salted_join, store
from feedscope.llm.texts import map_texts, cache_per_worker, text_bytes
from feedscope.llm.tokens import read_tokenizer_definition

END_TOKEN = "<|endoftext|>"

# `version` is a hash of the text, which distinguishes rows that share an id.
_IDENTITY_COLUMNS = ("doc_id", "version")


def build_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    costs: Mapping[int, float] | None = None,
    end_token: str = END_TOKEN,
) -> DataFrame:
    """Tokenize the texts and pack them with `pack_documents`, returning one row per `sequence_id`.

    `input_ids` has exactly `capacity` tokens: `sequence_tokens` document tokens, then padding.
    `end_token` both terminates each document and pads. `pieces` lists each piece's `offset`,
    `doc_id`, `token_start` and `n_tokens` in order, so cross-document attention can be masked.

    A null or empty text encodes to just the end token. Duplicate rows and null ids are all packed.
    The result doesn't depend on row order or partitioning.
    """
    costs = resolve_costs(costs)
    definition = read_tokenizer_definition(tokenizer_path)
    end_token_id = Tokenizer.from_str(definition).token_to_id(end_token)
    if end_token_id is None:
        raise ValueError(f"the tokenizer has no token {end_token}")
    encode = cache_per_worker(
        docs.sparkSession, _build_encoder, definition, end_token_id
    )
    texts_df = docs.select("doc_id", F.xxhash64(text_bytes()).alias("version"), "text")
    encoded_df = store(
        map_texts(texts_df, encode, "ids array<int>, n_tokens long", _IDENTITY_COLUMNS),
        "tokens",
    )

    placements_df = pack_documents(
        encoded_df, costs, separator_tokens=0, identity=_IDENTITY_COLUMNS
    )
    placements_df = store(
        placements_df.withColumn("piece", F.struct(*_IDENTITY_COLUMNS, "token_start")),
        "placements",
    )
    joined_df = salted_join(
        placements_df,
        _split_into_pieces(encoded_df, max(costs)),
        "piece",
        "sequence_id",
    )

    # Every piece has at least one token, so the collected lists are bounded by the capacity.
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_start", "n_tokens"))
    )
    tokens = F.flatten(F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"])
    padding = F.array_repeat(
        F.lit(end_token_id), (F.col("capacity") - F.col("sequence_tokens")).cast("int")
    )
    sequences = joined_df.groupBy("sequence_id", "capacity", "sequence_tokens")
    return sequences.agg(
        F.concat(tokens, padding).alias("input_ids"), pieces.alias("pieces")
    )


def _build_encoder(
    definition: str, end: int
) -> Callable[[list[bytes]], dict[str, list]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[bytes]) -> dict[str, list]:
        decoded = (text.decode(errors="replace") for text in texts)
        ids = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, end]
            for text in decoded
        ]
        return {"ids": ids, "n_tokens": list(map(len, ids))}

    return encode


def _split_into_pieces(encoded_df: DataFrame, max_length: int) -> DataFrame:
    """Return each distinct `piece` with its token `ids`."""
    pieces = F.transform(
        piece_starts(F.col("n_tokens"), max_length),
        lambda start: F.struct(
            F.struct(*_IDENTITY_COLUMNS, start.alias("token_start")).alias("piece"),
            F.slice("ids", start.cast("int") + 1, max_length).alias("ids"),
        ),
    )
    return encoded_df.select(F.inline(pieces)).dropDuplicates(["piece"])
