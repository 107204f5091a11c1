"""Tests for passenger record linkage. All people and addresses are synthetic."""

import itertools
import random
import string
from datetime import date, timedelta

import pytest

from tarmac.identity import linkage, queries
from tarmac.plans.star import StarSchema
from tests.feeds import row, write_tables


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_dir, messy_folder) -> str:
    return messy_folder if request.param == "messy" else str(data_dir / "sf0.01")


def test_shared_email_links_at_most_twenty_passengers(spark, tmp_path):
    def make_email_group(count: int) -> list[dict]:
        email = f"desk{count}@mail.example"
        keys = [f"{count}-{n}" for n in range(count)]
        return [row("passengers_en", key, 0, email=email, last_name="") for key in keys]

    fr_rows = [row("passengers_fr", "alone", 0)]
    folder = write_tables(
        tmp_path,
        passengers_en=make_email_group(20) + make_email_group(21),
        passengers_fr=fr_rows,
    )
    cluster_sizes_df = (
        queries.passenger_identity_clusters(spark, folder).groupBy("nb_records").count()
    )
    assert dict(cluster_sizes_df.collect()) == {20: 20, 1: 22}


def test_linkage_matches_near_duplicates_but_not_relatives(spark, tmp_path):
    rng = random.Random(2)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def random_dob() -> date:
        return date(1950, 1, 1) + timedelta(days=rng.randrange(20_000))

    first_names = [random_word() for _ in range(40)]
    countries = [random_word() for _ in range(8)]
    people = [
        [
            rng.choice(first_names),
            random_word(),
            rng.choice(countries),
            f"{random_word()}@x.example",
            random_dob(),
        ]
        for _ in range(600)
    ]
    duplicates = [list(person) for person in people[:100]]
    for i, duplicate in enumerate(duplicates):
        field, new_value = [
            (0, duplicate[0][:-1]),
            (1, random_word()),
            (3, None),
            (4, random_dob()),
        ][i % 4]
        duplicate[field] = new_value
    relatives = [
        [random_word(), last, country, None, random_dob()]
        for _, last, country, *_ in people[100:160]
    ]
    same_dob_people = [
        [first, random_word(), random_word(), random_word(), dob]
        for first, *_, dob in people[160:180]
    ]

    en_rows = [
        row("passengers_en", f"E{n}", 0, first_name=first, last_name=last, email=email)
        | {"nationality": f"{country}ish", "birth_date": str(dob)}
        for n, (first, last, country, email, dob) in enumerate(
            people + relatives + same_dob_people
        )
    ]
    fr_rows = [
        row("passengers_fr", f"F{n}", 0, prenom=first.upper(), nom=last, email=email)
        | {"nationalite": f"{country}ais", "date_naissance": f"{dob:%d/%m/%Y}"}
        for n, (first, last, country, email, dob) in enumerate(duplicates)
    ]
    folder = write_tables(tmp_path, passengers_en=en_rows, passengers_fr=fr_rows)
    pairs = queries.probabilistic_passenger_linkage(spark, folder).collect()

    assert all(0 <= pair.match_probability <= 1 for pair in pairs)
    predicted_pairs = {
        (pair.passenger_a, pair.passenger_b)
        for pair in pairs
        if pair.match_probability > 0.5
    }
    true_pairs = {(f"E{n}", f"F{n}") for n in range(len(duplicates))}
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)


def test_linkage_scores_all_pairs_in_block_and_downweights_common_values(
    spark, tmp_path
):
    rng = random.Random(3)

    def make_passenger(key: str, **overrides: str) -> dict:
        first, last, email = (
            "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(3)
        )
        dob = str(date(1950, 1, 1) + timedelta(days=rng.randrange(20_000)))
        defaults = dict(first_name=first, last_name=last, email=email, birth_date=dob)
        return row("passengers_en", key, 0, **defaults | overrides)

    shared_name = dict(first_name="John", last_name="Smith")
    en_rows = [
        make_passenger("A stranger", **shared_name),
        make_passenger(
            "Smith 1",
            **shared_name,
            email="jsmith@mail.example",
            birth_date="1980-03-04",
        ),
        make_passenger(
            "Smith 2",
            **shared_name,
            email="j.smith@mail.example",
            birth_date="1980-04-03",
        ),
        *(
            row("passengers_en", f"Triplet {n}", 0, email="ann@mail.example")
            for n in range(3)
        ),
        *(make_passenger(f"Desk {n}", email="desk@agency.example") for n in range(40)),
        *(make_passenger(f"Other {n}") for n in range(200)),
    ]
    fr_rows = [row("passengers_fr", "F", 0)]
    folder = write_tables(tmp_path, passengers_en=en_rows, passengers_fr=fr_rows)
    scored_df, _ = linkage.link_passengers(
        StarSchema(spark, folder).dim_passenger, min_probability=0
    )
    pairs = scored_df.select(
        "passenger_a", "passenger_b", "match_probability"
    ).collect()
    probabilities = {(a, b): probability for a, b, probability in pairs}

    assert len(pairs) == len(probabilities) == 3 + 3 + 40 * 39 // 2
    assert (
        min(
            p
            for (a, _), p in probabilities.items()
            if a.startswith(("Triplet", "Smith"))
        )
        > 0.99
    )
    assert probabilities["A stranger", "Smith 1"] < probabilities["Smith 1", "Smith 2"]
    assert max(p for (a, _), p in probabilities.items() if a.startswith("Desk")) < 0.5
