"""People found under several patient ids. Names, addresses and numbers are made up."""

import datetime as dt
import random

from carecadence.operators.identities import linked_groups, patient_identity_groups

BORN = dt.date(1980, 5, 17)


def test_matches_carry_on_and_missing_contacts_match_nothing(spark):
    rows = [
        (1, BORN, "A@example.org ", "+48 600 100 200"), (2, BORN, "a@example.org", None), (3, BORN, None, "600-100-200"),
        (3, BORN, "c@example.org", None), (4, BORN, "C@EXAMPLE.org", "12345678"), (5, BORN, " ", "12345678"), (6, BORN, " ", None),
        (7, dt.date(1981, 5, 17), "a@example.org", "600100200"), (8, None, "a@example.org", None), (9, None, "a@example.org", None),
        (10, dt.date(1900, 1, 1), "d@example.org", None), (11, dt.date(1900, 1, 1), "d@example.org", None),
    ]
    patients = spark.createDataFrame(rows, "patient_id long, date_of_birth date, email string, phone_number string")
    got = {r.patient_id: (r.person_id, r.ids_of_person) for r in patient_identity_groups(patients).collect()}
    assert got == {i: (1, 4) if i < 5 else (i, 1) for i in range(1, 12)}
    assert patient_identity_groups(patients.filter("false")).count() == 0


def test_groups_equal_a_plain_search_on_chains_and_random_links(spark):
    draw = random.Random(1)
    chain = draw.sample(range(1000, 1300), 300)
    links = list(zip(chain[1:], chain, strict=False)) + [(draw.randrange(200), draw.randrange(200)) for _ in range(110)]
    smallest = {i: i for link in links for i in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(got) == smallest and len(got) == len(smallest)
