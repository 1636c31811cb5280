import re

import pytest

from tributary.llm.pseudonyms import feistel, pseudonymise, pseudonymised

KEY = b"made up for the test"
#: Made-up values in valid formats.
VALUES = [
    "4111 1111 1111 1111", "2024-02-29", "29.02.2024", "123-45-6789", "192.168.10.7", "+44 20 7946 0958",
    "GB82WEST12345698765432", "jane.doe7@example.org", "GB82 WEST 1234 5698 7654 32", "3782 822463 10005", "12/31/2024",
    "3/7/2024", "2024-3-17", "7/31/2024",
]


def test_permutation_is_one_to_one_and_reversible():
    for size in (1, 2, 10, 1000):
        out = [feistel(v, size, KEY) for v in range(size)]
        assert sorted(out) == list(range(size))
        assert [feistel(v, size, KEY, back=True) for v in out] == list(range(size))


@pytest.mark.parametrize("value", VALUES)
def test_values_keep_their_format_and_can_be_restored(value):
    text = f"Before {value} and after, again {value}."
    changed, found = pseudonymise(text, KEY)
    assert len(found) == 2 and found[0] == found[1] and value not in changed
    digits = r"\d+" if value.count(".") == 3 else r"\d"  # the parts of an IP address have one to three digits
    shape = [re.sub(r"[A-Za-z]", "a", re.sub(digits, "9", t)) for t in (text, changed)]
    assert shape[0] == shape[1]
    assert pseudonymise(changed, KEY, back=True)[0] == text


def test_values_end_where_other_text_follows():
    # Made-up values, followed by what could be more of them.
    for value, rest in (("GB82 WEST 1234 5698 7654 32", " OK"), ("4111 1111 1111 1111", " 123"), ("ES91 2100 0418 4502 0005 1332", " PAID")):
        changed, found = pseudonymise(value + rest, KEY)
        assert len(found) == 1 and changed.endswith(rest) and value not in changed
        assert pseudonymise(changed, KEY, back=True)[0] == value + rest


def test_a_day_in_any_format_gets_the_same_day():
    days = [re.split("[-/]", pseudonymise(t, KEY)[0]) for t in ("2024-12-31", "31/12/2024", "12/31/2024")]
    assert days[0] == days[1][::-1] == [days[2][2], *days[2][:2]]


def test_invalid_values_and_other_text_stay():
    text = "4111 1111 1111 1112, 2023-02-29, 999.1.1.1, 000-12-3456, version 1.2.3, \0 and 1234567"
    assert pseudonymise(text, KEY) == (text, [])


def test_odd_rows(odd_docs):
    rows = odd_docs.select("text", pseudonymised(odd_docs.text, "secret").alias("new")).collect()
    assert all(r.new.text == r.text and not r.new.found for r in rows)
