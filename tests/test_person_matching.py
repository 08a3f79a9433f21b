"""Test entity resolution for people with multiple callsigns. All personal data is synthetic."""

import itertools
import string
from collections import defaultdict
from random import Random

import pytest

from radiolog.operators.registry.people import find_person_matches
from tests.builders import history, version
from tests.compare import collect_tuples

FIELDS = ("name", "surname", "city", "state", "country")


def get_matched_groups(
    spark, entries: dict[int, tuple], callsigns: dict[int, str] | None = None
) -> list[list[int]]:
    rows = (
        version(
            n,
            n,
            (callsigns or {}).get(n, f"Q{n}"),
            **dict(zip(FIELDS, entry, strict=False)),
        )
        for n, entry in entries.items()
    )
    groups = defaultdict(list)
    for person_id, radio_id in sorted(
        collect_tuples(
            find_person_matches(history(spark, *rows)), "person_id", "radio_id"
        )
    ):
        groups[person_id].append(radio_id)
    assert all(person_id == group[0] for person_id, group in groups.items())
    return list(groups.values())


def test_matches_variants_without_merging_distinct_people(spark):
    entries = {
        1: ("Renée", "Fal-Orleth", "Myrwell", "North"),
        2: (" RENEE", "falorleth", "MYRWELL", "north"),
        3: ("Renee", "Faloreth", "Myrwell", "North"),
        4: ("Falorleth", "Renee", "Myrwell", None),
        5: ("Renee", "Falorleth", "Mywrell", "North"),
        # Non-matches: a relative, the same name in another city, and typos in both names.
        6: ("Tavian", "Falorleth", "Myrwell", "North"),
        7: ("Renee", "Falorleth", "Oskby", "North"),
        8: ("Renea", "Felorleth", "Myrwell", "North"),
        # Matches entry 1 despite the added middle name.
        9: ("Renee Ilse", "Falorleth", "Myrwell", "North"),
        # A person with only one distinct callsign is not reported.
        10: ("Ithel", "Brale", "Oskby", "North"),
        11: ("Ithel", "Brale", "Oskby", "North"),
        # Non-matches: different short names, the same city name in two states, and insufficient data.
        20: ("Tim", "Vexley", "Oskby", "North"),
        21: ("Tom", "Vexley", "Oskby", "North"),
        22: ("Tom", "Vexley", "Oskby", "South"),
        23: ("Tom", "Vexley", "Oskby", None),
        24: ("Tom", None, "Oskby", "North"),
        25: ("Tom", "-", "Oskby", "North"),
        # Non-matches: the same city name in two countries, and distinct names one letter apart in one city.
        30: ("Maria", "Garcia", "Cordoba", None, "Spain"),
        31: ("Maria", "Garcia", "Cordoba", None, "Argentina"),
        32: ("Mario", "Rossi", "Lodi", None, "Italy"),
        33: ("Maria", "Rossi", "Lodi", None, "Italy"),
        34: ("Marta", "Rossi", "Lodi", None, "Italy"),
        # Matches: a typo in a short name, an abbreviated state, an initial, and a missing or misspelt city.
        40: ("John", "Whitaker", "Salem", "Oregon"),
        41: ("Jon", "Whitaker", "Salem", "Oregon"),
        42: ("Ann", "Ulmer", "Salem", "OR"),
        43: ("Ann", "Ulmer", "Salem", "Oregon"),
        44: ("P.", "Zorath", "Salem", "Oregon", "USA"),
        45: ("Petra", "Zorath", "Salem", "Oregon", "USA"),
        46: ("Hale", "Quorin", None, "Oregon", "USA"),
        47: ("Hale", "Quorin", "Salem", "Oregon", "USA"),
        48: ("Wyn", "Dwelby", "Myrwell"),
        49: ("Wyn", "Dwelby", "Myrwel"),
    }
    pairs = [[n, n + 1] for n in range(40, 50, 2)]
    assert get_matched_groups(spark, entries, {10: "QB1", 11: "qb1 "}) == [
        [1, 2, 3, 4, 5, 9],
        *pairs,
    ]


@pytest.mark.parametrize("n_namesakes", [0, 200])
def test_namesakes_with_more_records_do_not_prevent_a_match(spark, n_namesakes):
    location_variants = {
        ("John", "Smith"): ("Springfield", "OR", "USA"),
        ("Edith", "Varlow"): ("Springfield", None, "USA"),
        ("Hale", "Quorin"): (None, "Oregon", "USA"),
        ("Petra", "Zorath"): ("Springfield", "OR", None),
        ("Wynne", "Dwelby"): ("Slringfiepd", "OR", "USA"),
    }
    entries, expected = [], []
    for person, variant in location_variants.items():
        # When the state is missing, only the country distinguishes people with the same name.
        country = "USA" if variant[1] else "Canada"
        location_groups = [
            [variant, ("Springfield", "Oregon", "USA")],
            *(
                [("Springfield", state, country)] * 3
                for state in ("Illinois", "Missouri")
            ),
        ]
        for locations in location_groups:
            expected.append(
                list(range(len(entries) + 1, len(entries) + len(locations) + 1))
            )
            entries += [(*person, *location) for location in locations]
        entries += [
            (*person, "Springfield", f"O{n:02x}", f"U{n:02x}")
            for n in range(n_namesakes)
        ]
    assert get_matched_groups(spark, dict(enumerate(entries, 1))) == expected


def test_precision_and_recall_on_synthetic_duplicates(spark):
    rng = Random(0)

    def make_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))

    def add_typo(text: str) -> str:
        i = rng.randrange(len(text) - 1)
        left, right = text[i : i + 2]
        return (
            text[:i]
            + rng.choice([left, left + "q", right + left, "q" + left + right])
            + text[i + 2 :]
        )

    names = [make_word() for _ in range(200)]
    surnames = [make_word() for _ in range(600)]
    locations = [(make_word(), make_word(), f"land{n % 5}") for n in range(200)]
    variants = [
        lambda name, surname, city, state, country: (
            add_typo(name),
            surname,
            city,
            state,
            country,
        ),
        lambda name, surname, city, state, country: (
            name,
            add_typo(surname),
            city,
            None,
            country,
        ),
        lambda name, surname, city, state, country: (
            name,
            surname,
            add_typo(city),
            state[:2],
            country,
        ),
        lambda name, surname, city, state, country: (
            surname.upper(),
            name,
            city,
            state,
            None,
        ),
        lambda name, surname, city, state, country: (
            name[0],
            surname,
            city,
            state,
            country,
        ),
        lambda name, surname, city, state, country: (
            name,
            surname,
            None,
            state,
            country,
        ),
    ]
    hard_negatives = [
        lambda name, surname, city, state, country: (
            make_word(),
            surname,
            city,
            state,
            country,
        ),
        lambda name, surname, city, state, country: (
            name,
            surname,
            make_word(),
            make_word(),
            country,
        ),
        lambda name, surname, city, state, country: (
            name,
            surname,
            city,
            make_word(),
            "abroad",
        ),
    ]
    entries, expected = {}, set()
    for n in range(0, 4500, 3):
        # Skew the data so that one surname and one city each account for a third of the people.
        surname, location = (
            options[0] if rng.random() < 1 / 3 else rng.choice(options)
            for options in (surnames, locations)
        )
        entries[n] = person = (
            rng.choice(names) if surname != surnames[0] else make_word(),
            surname,
            *location,
        )
        entries[n + 1], entries[n + 2] = rng.choice(variants)(*person), rng.choice(
            hard_negatives
        )(*person)
        expected.add((n, n + 1))

    actual = {
        pair
        for group in get_matched_groups(spark, entries)
        for pair in itertools.combinations(group, 2)
    }
    assert len(actual & expected) >= 0.97 * len(actual)
    assert len(actual & expected) >= 0.95 * len(expected)
