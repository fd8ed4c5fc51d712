"""Generate small test tables with a high proportion of edge cases.

All data is synthetic, including email addresses and malformed text. Low-cardinality symbols and
values produce many ties, duplicates, name collisions and values exactly on a threshold.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import INF, NAN, arrow_table
from tickbell.sources.tables import SCHEMAS

SECURITIES = ["HOT"] * 5 + ["AAA", "BBB", "CCC", "aaa", "AAA ", "ÉTÉ", "_TWIN"]
PORTFOLIOS = ["_BIG"] * 3 + ["_A", "_B", "_C", "_D", "_TWIN", "CCC", "_𝔘"]
ADDRESSES = ["a@example.com", " A@Example.com ", "b@example.com", "Ünï@example.com"]
BATCHES = [0, 0, 1, 2, 3, 4, 5, 6, 7, 9, 10, 15, 16, 17, 23, 24]
EDGE_CASE_FIELDS = [
    "",
    " 7",
    "+7",
    "7.0",
    "1e2",
    " .5 ",
    "5.",
    "NaN",
    "-Infinity",
    "nan",
    "1d",
    "٣",
    "9" * 19,
]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every stored table, keyed by table name."""
    generator = _RowGenerator(seed)
    bars = generator.numbered(generator.bar, 900)
    firings = generator.numbered(generator.firing_line, 60)
    return {
        "listing_lines": generator.numbered(generator.listing_line, 70),
        "quote_responses": generator.numbered(generator.response, 50),
        "daily_bars": bars + generator.sample(bars, 60),
        "bar_lines": generator.numbered(
            lambda: (generator.line(generator.bar()[:8]),), 150
        ),
        "ticks": generator.numbered(generator.tick, 600)
        + [(0, 29, None, "HOT", 1.0, 1)],
        "alert_rules": generator.numbered(generator.rule, 500),
        "portfolios": generator.numbered(generator.portfolio, 30),
        "feed_lines": generator.numbered(generator.feed_line, 600),
        "submissions": generator.numbered(generator.submission, 150),
        "firing_lines": firings + generator.sample(firings, 15),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        table = arrow_table(name, rows_by_table.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    return str(output_dir)


class _RowGenerator(random.Random):
    def numbered(self, make_row, count: int) -> list[tuple]:
        """Generate rows with unique random 64-bit IDs that are independent of row order."""
        return [
            (row_id, *make_row())
            for row_id in self.sample(range(-(2**61), 2**61), count)
        ]

    def mostly(self, common_values: list, *edge_cases):
        return self.choice(edge_cases if self.random() < 0.08 else common_values)

    def price(self):
        return self.mostly(
            [9.0, 9.9, 10.0, 10.1, 11.0],
            None,
            NAN,
            INF,
            -INF,
            0.0,
            -2.0,
            5e-7,
            99.0,
            3e15,
        )

    def volume(self):
        return self.mostly([1, 10, 100, 1000], None, 0, -5, 2**40)

    def tick(self) -> tuple:
        batch = self.choice(BATCHES)
        on_time = [2000 * batch + offset for offset in (-2000, 0, 1, 1999)]
        time = self.mostly(
            on_time, None, -1, 2000 * batch - 30000, 2000 * batch - 30001, 10**15
        )
        return (
            batch,
            time,
            self.mostly(SECURITIES, None, "", "RARE"),
            self.price(),
            self.volume(),
        )

    def rule(self) -> tuple:
        return (
            self.mostly([0] * 10 + BATCHES, 8, 31),
            self.mostly(range(60), None, 2**40),
            self.mostly(ADDRESSES, None, " "),
            self.mostly(SECURITIES + PORTFOLIOS, None, "NONE", "RARE", "_EMPTY"),
            self.mostly([0, 1999, 2000, 4000, 5000, 12000], None, -1, 2**63 - 1),
            self.mostly(["<", ">"], None, ">="),
            self.mostly(["P", "P", "V"], None, "p"),
            self.mostly(
                [9.5, 10.0, 10.1, 100.0, 190.0, 400.0],
                None,
                NAN,
                INF,
                -INF,
                0.0,
                2e23,
                1e-4,
            ),
        )

    def portfolio(self) -> tuple:
        positions = [
            self.mostly([self.position()], None) for _ in range(self.randint(1, 3))
        ]
        entry = self.mostly(
            [(self.choice(PORTFOLIOS), positions)],
            (None, positions),
            ("_EMPTY", []),
            ("_A", None),
        )
        return self.mostly(BATCHES, 8, 30), *entry

    def position(self) -> dict:
        symbol = self.mostly(SECURITIES + ["RARE"], None, "NONE", "_A", "_B")
        return {
            "symbol": symbol,
            "shares": self.mostly([10, 10, -10, 20, 1], None, 0, 2**40),
        }

    def bar(self) -> tuple:
        days = [date(2014, 10, 1) + timedelta(n) for n in [*range(30), *range(70, 110)]]
        prices = [self.price() for _ in range(4)]
        key = self.mostly(SECURITIES, None, "OLD"), self.mostly(days, None)
        return (
            *key,
            *prices,
            self.volume(),
            self.price(),
            date(2014, 6, 30),
            date(2014, 12, 31),
        )

    def line(self, values) -> str | None:
        """Serialize values as a comma-separated line, randomly injecting malformed data."""
        replacements = {"nan": "NaN", "inf": "Infinity", "None": ""}
        fields = [replacements.get(str(value), str(value)) for value in values]
        if self.random() < 0.15:
            fields[self.randrange(len(fields))] = self.choice(
                [*EDGE_CASE_FIELDS, "2015-02-30", "2015-2-3"]
            )
        line = ",".join(fields)
        return self.mostly(
            [line],
            None,
            "",
            ",,,",
            line + ",,",
            line + ",x\t%0A",
            line[:9],
            ";".join(fields),
        )

    def feed_line(self) -> tuple:
        feed = self.mostly(["ticks"] * 10 + ["rules"] * 7 + ["portfolios"], "Ticks")
        batch, *values = self.rule() if feed == "rules" else self.tick()
        if feed == "portfolios":
            positions = [
                "{symbol}:{shares}".format(**self.position())
                for _ in range(self.randint(0, 3))
            ]
            values = [
                self.choice(PORTFOLIOS),
                *(
                    self.mostly([position], position + ":x", ":1")
                    for position in positions
                ),
            ]
        return feed, batch, self.line(values)

    def submission(self) -> tuple:
        kind = self.mostly(["rule"] * 5 + ["portfolio"], None, "RULE")
        if kind == "portfolio":
            pairs = [
                value
                for _ in range(self.randint(0, 2))
                for value in self.position().values()
            ]
            values = [self.choice(PORTFOLIOS), *pairs, *self.choice([[], ["LEFT"]])]
        else:
            values = [
                value for _ in range(self.randint(1, 3)) for value in self.rule()[2:]
            ]
        return self.moment(), kind, self.line(values)

    def moment(self) -> datetime:
        return datetime(2015, 1, 17, 9, self.randrange(4), tzinfo=timezone.utc)

    def firing_line(self) -> tuple:
        _, rule_id, email, symbol, delay, *condition = self.rule()
        line = self.line(
            [
                rule_id,
                email,
                symbol,
                "true",
                delay,
                "2015-01-17T09:00:00.000Z",
                *condition,
            ]
        )
        n_parens = self.choice([0, 1, 1, 2])
        folder = self.mostly(
            [f"fired-{1421485200000 + 2000 * n}" for n in range(5)], "lost"
        )
        return folder, line and "(" * n_parens + line + ")" * n_parens

    def listing_line(self) -> tuple:
        symbol = self.choice([*SECURITIES, "E.W", "", "Symbol", "ЖЖ"])
        templates = ['{}|Alpha, "Inc"|Q|N', "{}|Béta 工業", "{}||x", "{}| pad |"]
        template = self.choice(
            [*templates, *templates, "{}|", "{}", "||||", "{}\tTab", None]
        )
        return self.choice(["main", "other"]), template and template.format(symbol)

    def response(self) -> tuple:
        quotes = "".join(self.quote() for _ in range(self.randint(0, 6)))
        notes = f"<notes>{'x' * 100}{self.quote()}</notes>"
        valid_body = (
            f'<?xml version="1.0"?><query>{notes}<results>{quotes}</results></query>'
        )
        duplicate_results = f"<query>{notes}<results>{quotes}</results><results>{quotes}</results></query>"
        boundary_body = f"<query>{' ' * self.choice([85, 86])}</query>"
        invalid_bodies = [
            None,
            "",
            "INVALID,AAA",
            "INVALID" + valid_body,
            valid_body[:-3],
            valid_body + "timed out",
            duplicate_results * 2,
            "y" * 200,
        ]
        start = self.choice([date(2014, 12, 22), date(2015, 1, 5)])
        requested_symbols = [
            self.mostly([f"S{n}" for n in range(150)], None, "", "ｚ", "𝔘")
            for _ in range(8)
        ]
        body = self.choice(
            [valid_body] * 6 + [duplicate_results, boundary_body, *invalid_bodies]
        )
        return (
            start,
            start + timedelta(self.choice([7, 7, 8])),
            requested_symbols,
            self.moment(),
            body,
        )

    def quote(self) -> str:
        symbol, *values = ((self.line(self.bar()[:8]) or "") + "," * 8).split(",")
        tags = ["Date", "Open", "High", "Low", "Close", "Volume", "Adj_Close"]
        children = [
            self.mostly(
                [f"<{tag}>{value}</{tag}>"],
                "",
                f"<{tag}>\n {value}\t</{tag}>",
                "<Other/>",
            )
            for tag, value in zip(tags, values)
        ]
        attribute = self.mostly([f' Symbol="{symbol.replace("É", "&#201;")}"'], "")
        return (
            f"<quote{attribute}>{''.join(self.sample(children, len(children)))}</quote>"
        )
