"""Connected groups, ids and as-of values against plain versions. All rows are made up for the tests."""

import datetime as dt
import random

from quayside.operators.as_of import as_of
from quayside.operators.components import connected_components
from quayside.operators.identifiers import assign_ids
from quayside.plans.persons import merge_persons, shared_contacts


def plain_components(links):
    group = {}
    for a, b in links:
        group.setdefault(a, {a}), group.setdefault(b, {b})
        if group[a] is not group[b]:
            joined = group[a] | group[b]
            for node in joined:
                group[node] = joined
    return {node: min(members) for node, members in group.items()}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    order = list(range(400))
    rng.shuffle(order)
    links = list(zip(order, order[1:], strict=False))  # one long chain in random order
    links += [(1000, 1000 + i) for i in range(300)] + [(2000 + rng.randrange(80), 2000 + rng.randrange(80)) for _ in range(60)]
    links = [(a, b) for a, b in links if a != b]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == plain_components(links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_ids_depend_on_the_keys_alone(spark):
    keys = spark.createDataFrame([(f"k{i % 500}", i % 2) for i in range(1500)], "name string, part int")
    first = {(r.name, r.part): r.id for r in assign_ids(keys, ["name", "part"], "id", 70).collect()}
    again = {(r.name, r.part): r.id for r in assign_ids(keys.repartition(7), ["name", "part"], "id", 70).collect()}
    assert first == again and sorted(first.values()) == list(range(71, 71 + len(first)))


def test_as_of_equals_a_plain_search(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)

    def moment():
        return start + dt.timedelta(hours=rng.randrange(24 * 9))

    # One key has most of the rows and versions.
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *[moment() for _ in range(9)]])) for i in range(400)]
    versions = [(rng.choice([1, 1, 2, 4, None]), moment(), rng.randrange(3), rng.choice([None, "x", "y"])) for _ in range(150)]
    found = as_of(
        spark.createDataFrame(rows, "id long, key long, at timestamp_ntz"), spark.createDataFrame(versions, "key long, changed_at timestamp_ntz, rev int, city string"),
        "key", "at", "changed_at", ("changed_at", "rev", "city"), ("city", "rev"),
    )
    got = {r.id: (r.city, r.rev) for r in found.collect()}
    for number, key, at in rows:
        valid = [v for v in versions if v[0] == key and key is not None and at is not None and v[1] <= at]
        best = max(valid, key=lambda v: (v[1], v[2], v[3] or ""), default=(None,) * 4)
        assert got[number] == (best[3], best[2])


def test_persons_link_through_chains_but_not_placeholders(spark):
    start = dt.datetime(2024, 1, 1)
    customers = [("core", i, f"Name {i}", None if i % 2 else f"c{i}@mail.example", "Town", None, start + dt.timedelta(days=i % 5), 1) for i in range(80)]
    contacts = [("core", i + j, "phone", f"+1 (00) {i:04d}") for i in range(40) for j in (0, 1)]  # a chain from 0 to 40
    contacts += [("core", i, "email", " None@mail.example") for i in range(40, 61)]  # 21 holders
    contacts += [("core", i, "email", "Home@mail.example ") for i in range(61, 80)] + [("core", 999, "email", "home@mail.example"), ("core", 1, "fax", "5"), ("core", 2, "phone", None), ("core", 3, "phone", "-")]
    people = spark.createDataFrame(customers, "source_id string, customer_id long, full_name string, email string, city string, birth_date date, changed_at timestamp_ntz, rev int")
    reached = spark.createDataFrame(contacts, "source_id string, customer_id long, kind string, value string")
    found = {r.person: r for r in merge_persons(people, reached).collect()}
    assert sorted(len(r.members) for r in found.values()) == [1] * 20 + [19, 41]
    chain = found["core:0"]
    assert chain.members == sorted(f"core:{i}" for i in range(41)) and chain.full_name_from == "core:14" and chain.email_from == "core:14"
    assert (chain.birth_date, chain.birth_date_from) == (None, None)
    assert shared_contacts(people, reached, most_holders=21).count() > shared_contacts(people, reached).count()
