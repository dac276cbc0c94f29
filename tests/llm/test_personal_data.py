"""Personal-data spans on characters and lengths that real texts hold now and then. All numbers and addresses are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fanin.llm import personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """What the definitions of the four kinds say, without regard to speed."""

    def valid_card(found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()][::-1]
        doubled = [d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(digits)]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0

    tests = {
        "email": (EMAIL, lambda found: True),
        "ip": (IP, lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (CARD, valid_card),
        "phone": (PHONE, lambda found: 10 <= sum(c.isdigit() for c in found) <= 15),
    }
    spans = [(m.start(), m.end(), kind) for kind, (pattern, test) in tests.items() for m in re.finditer(pattern, text) if test(m[0])]
    return sorted(spans, key=lambda s: (s[0], list(tests).index(s[2])))


@pytest.fixture(scope="module")
def weights():
    samples = [f"mail a.b{i}@example.com or +1 (23{i % 10}) 555-01{i % 90 + 10} at 10.0.{i}.7 in 2024" for i in range(60)]
    return personal_data.fit([text[a:b] for text in samples for a, b in personal_data.windows(text)])


def test_exact_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    parts = [*"0123456789" * 2, *" .+-()@%_aZ\n", "10.0.0.1", "4111 1111 1111 1111", "+44 20 7946 0018", "x@y.org"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 40)))
        assert personal_data.exact_spans(text) == (want := plain_spans(text)), text
        found += len(want)
    assert found > 5_000


def test_digits_of_other_scripts_and_leading_zeros(weights):
    for text in ("see note 1.2.3.² here", "①.2.3.4", "١٢٣.1.1.1", "1.2.3.४"):
        exact, every = personal_data.find(text, weights)
        assert exact == plain_spans(text) if text.isascii() else exact == []
        assert set(exact) <= set(every)
    long = "0" * 5_000 + "1.2.3.4"
    assert personal_data.find(long, weights)[0] == [(0, len(long), "ip")]


def test_long_runs_of_numbers_are_searched_in_blocks(weights):
    rng = random.Random(4)
    text = " ".join(str(rng.randrange(10 ** rng.randint(1, 9))) for _ in range(20_000))
    ((low, high),) = personal_data.windows(text)
    assert (low, high) == (0, len(text))
    assert max(len(places) for places, _ in personal_data.candidates(text)) < personal_data.BLOCK + personal_data.LONGEST
    added = personal_data.best(f"{text} +1 (234) 555-0123", weights)
    assert all(a[1] <= b[0] for a, b in zip(added, added[1:], strict=False))


def test_best_division_equals_trying_them_all(weights):
    rng = random.Random(6)
    for _ in range(150):
        text = "".join(rng.choices(["1", "23", "555", ".", " ", "@", "a", "+", "-"], k=7))
        spans = [(start, end, row @ weights - personal_data.MARGIN) for places, rows in personal_data.candidates(text) for (_, _, start, end), row in zip(places, rows, strict=True)]

        def highest(start: int) -> float:
            return max([0.0, *(max(score) + highest(end) for at, end, score in spans if at >= start)])

        total = sum(max(next(score for a, e, score in spans if (a, e) == (start, end))) for start, end, _ in personal_data.best(text, weights))
        assert np.isclose(total, highest(0))
