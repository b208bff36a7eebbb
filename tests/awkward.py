"""A small synthetic dataset of edge cases that the schemas allow.

It includes deliberately malformed bodies, extreme numbers, tied timestamps and points, ids that differ only in case or
padding, strings at and over the length limits, and one hot key per table with about a third of the rows.
"""

import json
import random

from tests.support import (
    at,
    make_batch_row,
    fact,
    make_fetch,
    epoch_millis,
    make_player,
)

INT_MAX = 2**31 - 1
IDS = [
    "",
    "a",
    "A",
    "a ",
    "￮",
    "😀",
    "😀" * 100,
    "x" * 101,
    "it's",
    *[f"p{n}" for n in range(21)],
]
NAMES = [None, "", "Ann", "ann", "Ann ", 'say "hi"\n', "null", "n" * 100, "n" * 101]
CHAMPIONS = [
    None,
    "",
    "Zoe",
    "ZOE",
    "Zoé",
    "Zoé",
    "Zoe ",
    'K"\\\t',
    "Bo",
    "Cy",
    "c" * 50,
    "c" * 51,
]
REFS = ["", "m1", "M1 ", *[f"M{n}" for n in range(40)]]
BROKEN_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    "<html>down</html>",
    '{"a": 1} x',
    "{}{}",
    '{"a": [1, 2',
    "{}",
]
WRONG_TYPES = ["7", 7.0, 2**31, [], {}, True, ""]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    return {
        "ladder_fetches": generator.feed(
            60, "ladder_id", [1, 2, 3, 4, -5], generator.ladder_body
        ),
        "history_fetches": generator.feed(
            120, "puuid", ["BOT", *IDS], generator.history_body
        ),
        "match_fetches": generator.feed(
            200, "match_ref", ["M7", *REFS[:-5]], generator.match_body
        ),
        "summoner_fetches": generator.feed(
            30,
            "summoner_id",
            ["s1", "", "S1", "s2", "s3", "s9"],
            generator.summoner_body,
        ),
        "players": generator.players(),
        "participant_stats": generator.facts(),
        "participant_batches": generator.batches(),
    }


class _DataGenerator(random.Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def number(self) -> int | None:
        return (
            self.choice([None, INT_MAX, -INT_MAX - 1])
            if self.random() < 0.08
            else self.randrange(4)
        )

    def flag(self) -> bool | None:
        return self.choice([True, True, False, False, None])

    def moment(self) -> int:
        """Return a minute offset from a coarse grid spanning eleven days, so that timestamps often tie."""
        return self.choice([0, 1, 2, 8, 10]) * 1440 + self.choice(
            [0, 30, 60, 90, 150, 1410]
        )

    def sparse(self, values: dict) -> dict | None:
        return (
            None
            if self.random() < 0.03
            else {key: value for key, value in values.items() if self.random() > 0.08}
        )

    def text(self, document: dict) -> str | None:
        if self.random() < 0.15:
            return self.choice(BROKEN_BODIES)
        return json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 5)
        )
        return self.sample(rows, len(rows))

    def feed(self, count: int, key_col: str, key_values: list, make_body) -> list[dict]:
        rows = []
        for seq in self.sample(range(-50, 5000), count):
            metadata = {
                "fetched_at": at(self.moment()),
                "http_status": self.choice([200, 200, 429, 500, None]),
            }
            template = (
                self.choice(rows)
                if rows and self.random() < 0.1
                else {"body": make_body(), key_col: self.skewed(key_values)}
            )
            rows.append(
                make_fetch(
                    seq, template["body"], **{key_col: template[key_col]}, **metadata
                )
            )
        return self.with_copies(rows)

    def mistype(self, objects: list, field_names: list[str]) -> list:
        if self.random() < 0.1:
            objects.append(
                self.choice(
                    [{self.choice(field_names): self.choice(WRONG_TYPES)}, 5, []]
                )
            )
        return objects

    def ladder_body(self) -> str | None:
        size = self.choice([0, 1, 3, 12, 25, 25, 130])
        entries = [
            self.sparse(
                {
                    "puuid": self.choice(
                        [None, "BOT", *IDS, *[f"q{n}" for n in range(size * 2 - 50)]]
                    ),
                    "summonerId": self.choice([None, "", "s1", "s2", "s3", "s4", 12]),
                    "leaguePoints": self.number(),
                    "rank": self.choice([None, "I", "I", "II", 4, "😀" * 10, "r" * 11]),
                    "wins": self.number(),
                    "losses": self.number(),
                    **{
                        key: self.flag()
                        for key in (
                            "veteran",
                            "inactive",
                            "freshBlood",
                            "hotStreak",
                            "Wins",
                        )
                    },
                }
            )
            for _ in range(size)
        ]
        return self.text(
            {"entries": self.mistype(entries, ["leaguePoints", "wins", "hotStreak"])}
        )

    def history_body(self) -> list | None:
        size = self.choice([None, 0, 3, 9, 10, 11, 25])
        offset = self.randrange(0, 40, 10)
        return (
            None
            if size is None
            else [self.skewed([*REFS[offset : offset + 13], None]) for _ in range(size)]
        )

    def summoner_body(self) -> dict | None:
        return self.choice(
            [None, {}, {"puuid": self.choice(IDS), "summoner_level": self.number()}]
        )

    def values(self) -> dict:
        counters = {name: self.number() for name in ("kills", "deaths", "assists")}
        names = {
            "summoner_name": self.skewed(["Ann", *NAMES]),
            "champion_name": self.skewed(["Bo", *CHAMPIONS]),
        }
        return {**names, "win": self.flag(), **counters}

    def match_body(self) -> str | None:
        participants = []
        for _ in range(self.choice([0, 2, 6, 10])):
            values = self.values()
            values |= {
                "summonerName": values.pop("summoner_name"),
                "championName": values.pop("champion_name"),
            }
            participants.append(
                self.sparse(
                    {"puuid": self.skewed(["BOT", None, 7, *IDS]), "a.b": {}, **values}
                )
            )
        info = {
            "gameId": self.skewed([3, None, "3", 2**63, 2**63 - 1, *range(60, 120)]),
            "gameCreation": (
                epoch_millis(self.moment())
                if self.random() < 0.8
                else self.choice([0, -5, None, "1", 1.5])
            ),
            "gameDuration": self.choice(
                [1799, 1800, 1800, 3600, 9000, 0, None, "60", 2**31]
            ),
            "gameVersion": self.choice(
                ["7.10.311", "7.10", "7.1.0", "7", "", "..", None, 7]
            ),
            "queueId": self.choice([1, 1, 2, None, "1", 1.0]),
            "participants": self.mistype(participants, ["kills", "win"]),
        }
        info = (
            self.choice([{}, {"other": None}, []])
            if self.random() < 0.06
            else self.sparse(info)
        )
        return self.text({"info": info})

    def players(self) -> list[dict]:
        return [
            make_player(
                ladder_id,
                puuid,
                1 if puuid == "BOT" else self.randrange(2, 40),
                league_points=self.number(),
                division=self.choice([None, "", "I", "I ", "😀" * 10, "d" * 11]),
                wins=self.number(),
                veteran=self.flag(),
                last_updated=at(-self.random() * 200_000),
            )
            for ladder_id, size in (
                (1, 28),
                (2, 3),
                (3, 1),
                (7, 6),
                (8, 0),
                (9, 0),
                (10, 0),
            )
            for puuid in ["BOT", *self.sample(IDS, size)]
        ]

    def facts(self) -> list[dict]:
        rows = [
            fact(3, puuid, **self.values())
            for puuid in [*IDS, *[f"crowd{n}" for n in range(400)]]
        ]
        rows += [
            fact(match_id, "BOT", **self.values()) for match_id in range(1000, 1400)
        ]
        for match_id in [-(2**63), -5, 2**63 - 1, *range(10, 90)]:
            offset = self.randrange(len(IDS) - 4)
            teammates = IDS[offset : offset + 5]
            participants = teammates + self.sample(
                sorted({"BOT", *IDS} - set(teammates)), self.choice([5] * 8 + [4, 6, 9])
            )
            first_team_won = self.random() < 0.5
            for position, puuid in enumerate(participants):
                win = (
                    first_team_won == (position < 5)
                    if self.random() < 0.98
                    else self.flag()
                )
                rows.append(
                    fact(
                        match_id,
                        puuid,
                        **self.values() | {"win": win},
                        lp=self.number(),
                    )
                )
        return self.sample(rows, len(rows))

    def batches(self) -> list[dict]:
        rows = []
        for seq in self.sample(range(-20, 3000), 300):
            key = self.skewed(
                [
                    (3, "a"),
                    *[(self.choice([None, 3, 11, 95]), self.choice([None, *IDS]))] * 30,
                ]
            )
            rows.append(make_batch_row(seq, *key, **self.values()))
        return self.with_copies(rows)
