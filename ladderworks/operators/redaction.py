"""Find and redact erased players in table rows and response bodies."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    sha2,
    when,
    xxhash64,
)

from ladderworks.operators.bloom import BloomFilter
from ladderworks.operators.ladders import parse_ladders
from ladderworks.operators.matches import parse_matches
from ladderworks.operators.records import repartition_for_parsing

# The JSON keys that identify the player (PII) in a ladder entry or match participant.
PERSONAL_KEYS = ("puuid", "summonerId", "summonerName")

# Maps each JSON feed to its parser and the key path to its player array.
PLAYER_LISTS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "ladder_fetches": (parse_ladders, ["entries"]),
    "match_fetches": (parse_matches, ["info", "participants"]),
}

# Raw text is scanned in chunks of this many bytes to keep the cost linear in the body length.
_PIECE_BYTES = 256


def fingerprint_players(players_df: DataFrame) -> DataFrame:
    """Return the hashes and byte length of each distinct ``puuid``, so it can be matched without being stored."""
    ids_df = players_df.select("puuid").dropna().distinct()
    return ids_df.selectExpr(
        "sha2(puuid, 256) AS id_digest",
        "xxhash64(puuid) AS id_hash",
        "octet_length(puuid) AS bytes",
    )


@dataclass(frozen=True)
class ErasedPlayers:
    """A player set of any size, built from :func:`fingerprint_players`. Other players' rows are rarely shuffled."""

    digests: DataFrame
    known: BloomFilter
    id_lengths: list[int]

    @classmethod
    def of(cls, fingerprints_df: DataFrame) -> "ErasedPlayers":
        """Build the set, collecting the distinct id lengths: fewer than sqrt(2 * total id bytes), and usually one."""
        counts_by_length = dict(fingerprints_df.groupBy("bytes").count().collect())
        bloom_filter = BloomFilter.of(
            fingerprints_df.select("id_hash"), sum(counts_by_length.values())
        )
        return cls(
            fingerprints_df.select("id_digest"), bloom_filter, sorted(counts_by_length)
        )

    def among(self, df: DataFrame, puuid_sql: str) -> DataFrame:
        """Return the rows where the expression ``puuid_sql`` matches an erased player."""
        return self._joined(df, puuid_sql, "left_semi")

    def without(self, df: DataFrame, puuid_sql: str) -> DataFrame:
        """Return the rows where the expression ``puuid_sql`` does not match an erased player."""
        unmatched_df = self.known.stopped(
            df.withColumn("id_hash", xxhash64(expr(puuid_sql)))
        )
        return unmatched_df.select(df.columns).union(
            self._joined(df, puuid_sql, "left_anti")
        )

    def mentions(self, player_lists_df: DataFrame) -> DataFrame:
        """Return the :func:`extract_listed_players` responses that contain erased players, with their ``positions``.

        For an invalid body, an id matches anywhere in the raw text and ``positions`` is empty.
        """
        entries_df = player_lists_df.selectExpr(
            "fetch_seq", "posexplode(puuids) AS (position, puuid)"
        )
        matched_df = self.among(
            entries_df.unionByName(
                self._stretches(player_lists_df), allowMissingColumns=True
            ),
            "puuid",
        )
        return matched_df.groupBy("fetch_seq").agg(
            collect_set("position").alias("positions")
        )

    def _joined(self, df: DataFrame, puuid_sql: str, how: str) -> DataFrame:
        candidates_df = self.known.passed(
            df.withColumn("id_hash", xxhash64(expr(puuid_sql)))
        )
        candidates_df = candidates_df.withColumn(
            "id_digest", sha2(expr(puuid_sql), 256)
        )
        return candidates_df.join(self.digests, "id_digest", how).select(df.columns)

    def _stretches(self, player_lists_df: DataFrame) -> DataFrame:
        """Return, as ``puuid``, every substring of an invalid body with the same byte length as an erased id."""
        bodies_df = player_lists_df.dropna(subset="unsound_body").selectExpr(
            "fetch_seq", "binary(unsound_body) AS text"
        )
        chunk_bytes_with_overlap = _PIECE_BYTES + max(self.id_lengths, default=0)
        return (
            bodies_df.selectExpr(
                "*", f"explode(sequence(1, length(text) + 1, {_PIECE_BYTES})) AS start"
            )
            .selectExpr(
                "fetch_seq",
                f"substring(text, start, {chunk_bytes_with_overlap}) AS text",
            )
            .withColumn("bytes", explode(lit(self.id_lengths).cast("array<int>")))
            .filter("bytes <= length(text)")
            .selectExpr(
                "*",
                f"explode(sequence(1, least({_PIECE_BYTES}, length(text) - bytes + 1))) AS start",
            )
            .selectExpr("fetch_seq", "string(substring(text, start, bytes)) AS puuid")
        )


def extract_listed_players(records: DataFrame, feed: str) -> DataFrame:
    """Return each response's ``fetch_seq`` with its ``puuids`` in array order or, if invalid, its ``unsound_body``."""
    parse, path = PLAYER_LISTS[feed]
    select_exprs = [
        "fetch_seq",
        f"{path[-1]}.puuid AS puuids",
        "if(sound, NULL, body) AS unsound_body",
    ]
    return parse(repartition_for_parsing(records)).selectExpr(*select_exprs)


def redacted(
    records: DataFrame, feed: str, mentions_df: DataFrame, mention_count: int
) -> DataFrame:
    """Remove erased players' personal keys from the responses, and null out invalid bodies that contain their ids.

    Only bodies that pass a Bloom filter on the staged ``mentions_df`` are shuffled, and only true matches are edited.
    """
    bloom_filter = BloomFilter.of(mentions_df.select("fetch_seq"), mention_count)
    redacted_body = _redact_personal_keys(
        expr("if(size(positions) > 0, body, NULL)"), PLAYER_LISTS[feed][1]
    )
    candidates_df = bloom_filter.passed(records).join(mentions_df, "fetch_seq", "left")
    candidates_df = candidates_df.withColumn(
        "body", when(isnull("positions"), col("body")).otherwise(redacted_body)
    )
    return bloom_filter.stopped(records).union(candidates_df.select(records.columns))


def _redact_personal_keys(body: Column, path: list[str]) -> Column:
    """Remove the personal keys from the elements at ``positions`` in the JSON array at ``path``.

    All other values are preserved verbatim. A round trip through a typed parser would turn ``7.0`` into ``7``,
    making a mistyped value valid.
    """

    @arrow_udf("string")
    def redact_bodies(bodies: pa.Array, positions: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(parse_int=str).raw_decode
        match_separators = re.compile(r"[\s,:]*").match

        def redact_json(text: str, selectors: list[set]) -> str:
            """Recurse into the object keys or array indices selected at each level, then drop the personal keys."""
            parts, start = [], match_separators(text, 1).end()
            while start < len(text) - 1:
                key, key_end = (
                    decode(text, start) if text[0] == "{" else (len(parts), start)
                )
                value_start = match_separators(text, key_end).end()
                _, end = decode(text, value_start)
                if selectors and key in selectors[0]:
                    parts.append(
                        text[start:value_start]
                        + redact_json(text[value_start:end], selectors[1:])
                    )
                elif selectors or key not in PERSONAL_KEYS:
                    parts.append(text[start:end])
                start = match_separators(text, end).end()
            return text[0] + ",".join(parts) + text[-1]

        pairs = zip(bodies.to_pylist(), positions.to_pylist())
        path_selectors = [{key} for key in path]
        return pa.array(
            [
                text and redact_json(text.strip(), [*path_selectors, set(indices)])
                for text, indices in pairs
            ],
            pa.string(),
        )

    return redact_bodies(body, "positions")
