"""Generate small edge-case logs for tests. All content, including corrupted lines, is synthetic.

Low-cardinality keys and coarse timestamps produce many ties and many rows exactly on a window boundary
or deadline. One hot key accounts for about half of each log. Event times span the epoch, which is also
a day boundary, and arrive out of order by seconds to hours. Every nullable field is occasionally null.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta

from shoppulse.sources import logs
from shoppulse.sources.logs import Log

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SENSORS = ["sensor_2", "sensor_1 ", "Sensor_1", "", "straße", "炉🌡", "x" * 20, "y" * 21]
SENSORS += ['"a,\r\nsensor_1', "\ufeffsensor_1"]


class _FuzzRandom(random.Random):
    def mostly(self, common: object, *rare: object) -> object:
        return common if self.random() < 0.5 else self.choice(rare)

    def or_null(self, value: object) -> object:
        return None if self.random() < 0.03 else value

    def arrivals(
        self, count: int, steps: Sequence[int], delays: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield pairs of increasing ``seq`` and event time. The clock advances by ``steps`` and crosses zero halfway."""
        increments = [self.choice(steps) for _ in range(count)]
        seq, clock = -5000, -sum(increments[: count // 2])
        for increment in increments:
            seq = seq + self.choice([1, 1, 7, 1000])
            clock = clock + increment
            yield seq, clock - (self.choice(delays) if self.random() < 0.25 else 0)

    def corrupt(self, fields: list[str], separator: str) -> str:
        if self.random() < 0.3:
            index = self.randrange(len(fields))
            field = fields[index]
            malformed = [
                "",
                f" {field}",
                f"{field}\r",
                f"{field}\u2028",
                f"-{field}",
                f'"{field}"',
            ]
            fields[index] = self.choice([*malformed, "9" * 19, "１２", "1.5", "1e3"])
        return separator.join(
            self.choice([fields] * 12 + [fields[:-1], [*fields, "extra", ""], []])
        )


def _generate_user_behavior(dice: _FuzzRandom) -> Iterator[tuple]:
    for seq, time in dice.arrivals(
        900, [0, 0, 0, 1, 59, 60] * 40 + [4000], [1, 300, 900, 7200]
    ):
        user = dice.mostly(7, -3, 0, 64, -(2**63), 2**63 - 1, *range(100, 130))
        item = dice.mostly(5, *range(1, 12))
        category = dice.mostly(1, 2, 3)
        values = (
            user,
            item,
            category,
            dice.mostly("pv", "pv", "cart", "buy", "PV"),
            time,
        )
        yield seq, *map(dice.or_null, values)


def _generate_ad_clicks(dice: _FuzzRandom) -> Iterator[tuple]:
    for seq, time in dice.arrivals(1200, [0, 0, 0, 1, 4, 5], [1, 5, 600, 7200]):
        user, ad = dice.mostly((7, 1), (7, 2), (100, 1), (101, 2), (102, 3))
        yield seq, *map(
            dice.or_null,
            (user, ad, dice.mostly("north", "North", "", "岚"), "town", time),
        )


def _generate_logins(dice: _FuzzRandom) -> Iterator[tuple]:
    for seq, time in dice.arrivals(
        900, [0, 0, 0, 0, 1, 1, 2] * 5 + [57], [1, 2, 3, 4, 100]
    ):
        user = dice.mostly(7, *[8] * 20, *range(100, 140))
        ip = dice.mostly(f"192.0.2.{user}", f"192.0.2.{user + 1}", "")
        yield seq, *map(
            dice.or_null,
            (user, ip, dice.mostly("fail", "fail", "success", "success", "FAIL"), time),
        )


def _generate_transaction_id(dice: _FuzzRandom) -> object:
    return dice.mostly("t0", "", "T0", *(f"t{i}" for i in range(1, 120)))


def _generate_orders(dice: _FuzzRandom) -> Iterator[tuple]:
    for seq, time in dice.arrivals(
        900, [0, 0, 0, 60], [1, 60, 61, 899, 900, 901, 3600]
    ):
        order = dice.mostly(1, *range(1000 + time // 200, 1008 + time // 200))
        event_type = dice.mostly("create", "pay", "pay", "pay", "modify", "PAY")
        yield seq, *map(
            dice.or_null, (order, event_type, _generate_transaction_id(dice), time)
        )


def _generate_receipts(dice: _FuzzRandom) -> Iterator[tuple]:
    for seq, time in dice.arrivals(400, [0, 60], [1, 59, 61, 3600]):
        yield seq, *map(
            dice.or_null,
            (_generate_transaction_id(dice), dice.mostly("card", "wallet", ""), time),
        )


def _generate_marketing_events(dice: _FuzzRandom) -> Iterator[tuple]:
    for _, time in dice.arrivals(
        300, [0, 0, 100_000], [1, 999, 1000, 900_000, 3_600_000]
    ):
        behavior = dice.mostly("CLICK", "PURCHASE", "BROWSE", "UNINSTALL", "uninstall")
        yield tuple(
            map(
                dice.or_null,
                (
                    dice.mostly(7, 8, 9),
                    behavior,
                    dice.mostly("store", "store", ""),
                    time,
                ),
            )
        )


def _generate_sensor_readings(dice: _FuzzRandom) -> Iterator[tuple]:
    for seq, time in dice.arrivals(700, [0, 0, 100], [1, 599, 600, 3000]):
        temperature = dice.mostly(
            70.5, 65.0, 65.1, 80.0, 0.0, -0.0, -12.25, float("nan")
        )
        yield seq, *map(
            dice.or_null, (dice.mostly("sensor_1", *SENSORS), time, temperature)
        )


def _generate_topic_messages(dice: _FuzzRandom) -> list[tuple]:
    messages = []
    for i in range(500):
        sensor = dice.mostly("sensor_1", *SENSORS)
        temperature = dice.mostly(
            "65", "070.50", "-0.000012", "-0", "12345678.9", "NaN"
        )
        payload = dice.corrupt([sensor, str(i), temperature], ",")
        payload = dice.choice([payload] * 8 + [None, "  ", " link  up "])
        messages.append(
            (i // 3, i % 3, dice.or_null(sensor), payload, EPOCH + timedelta(seconds=i))
        )
        if dice.random() < 0.2:
            messages.append(dice.choice(messages))
    return messages


def _generate_requests(dice: _FuzzRandom) -> Iterator[tuple]:
    edge_case_urls = ["/a.css", "/a.CSS", "/a.js", "/a.js?v=3", "/ｚ", "/🌡", "/%s"]
    invalid_timestamps = [
        "31/02/1970:00:00:00",
        "01/01/1970:24:00:00",
        "01/01/1970:00:00:60",
        "1/1/1970:00:00:00",
    ]
    for seq, time in dice.arrivals(
        900, [0, 0, 1, 1, 4, 5] * 40 + [700], [1, 2, 5, 300, 900]
    ):
        timestamp = dice.choice(
            [f"{EPOCH + timedelta(seconds=time):%d/%m/%Y:%H:%M:%S}"] * 60
            + invalid_timestamps
        )
        url = dice.mostly("/", *edge_case_urls, *(f"/{i}" for i in range(9)))
        yield seq, dice.corrupt(
            ["192.0.2.1", "-", dice.mostly("-", "u7"), timestamp, "+0800", "GET", url],
            " ",
        )


def _generate_text_lines(dice: _FuzzRandom) -> Iterator[tuple]:
    fragments = [
        "a",
        "A",
        "é",
        "e\u0301",
        "sparks",
        "hadoop",
        "Spark",
        " ",
        "\t",
        "\r",
        "\x0b",
        "\u00a0",
        "\u2028",
    ]
    for seq, _ in dice.arrivals(300, [0], [0]):
        yield seq, "".join(
            dice.mostly(dice.choice([" ", "a "]), *fragments)
            for _ in range(dice.randrange(9))
        )


def _generate_key_time_lines(dice: _FuzzRandom) -> Iterator[tuple]:
    for seq, time in dice.arrivals(700, [0, 0, 500, 1000], [1, 999, 1000, 1001, 3000]):
        yield seq, dice.corrupt(
            [dice.mostly("main", "other", "", "键"), str(1_000_000 + time)], " "
        )


def _generate_landing_lines(dice: _FuzzRandom) -> list[tuple]:
    lines = []
    for file_index in range(18):
        for line_no in range(1, 25):
            seconds = f"{dice.randrange(200_000):07d}"
            tx_id = dice.mostly("t0", "", *(f"t{n}" for n in range(30)))
            feed, fields = [
                ("behavior", ["007", "5", "1", dice.mostly("pv", ""), seconds]),
                ("ad_click", ["7", "1", "north", "", seconds]),
                ("login", ["7", "192.0.2.7", "fail", seconds]),
                ("order", ["1", "pay", tx_id, seconds]),
                ("receipt", [tx_id, "card", seconds]),
                ("LOGIN", ["7", "192.0.2.7", "fail", seconds]),
            ][file_index % 6]
            line = ",".join(fields) if file_index < 6 else dice.corrupt(fields, ",")
            lines.append((f"file-{file_index}", line_no, feed, line))
    return lines + lines[::3]


def generate_edge_case_logs(seed: int) -> dict[Log, list[tuple]]:
    """Return the generated rows for each log, in arrival order."""
    generators = {
        logs.USER_BEHAVIOR: _generate_user_behavior,
        logs.AD_CLICKS: _generate_ad_clicks,
        logs.LOGINS: _generate_logins,
        logs.ORDERS: _generate_orders,
        logs.RECEIPTS: _generate_receipts,
        logs.MARKETING: _generate_marketing_events,
        logs.SENSOR_READINGS: _generate_sensor_readings,
        logs.SENSOR_TOPIC: _generate_topic_messages,
        logs.ACCESS_LOG: _generate_requests,
        logs.TEXT_LINES: _generate_text_lines,
        logs.KEY_TIME_LINES: _generate_key_time_lines,
        logs.CSV_LANDING: _generate_landing_lines,
    }
    return {
        log: list(generate(_FuzzRandom(f"{seed} {log.name}")))
        for log, generate in generators.items()
    }
