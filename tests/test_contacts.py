"""Customers registered more than once, on small made-up contacts."""

from __future__ import annotations

import pytest

from rackline.operators.contacts import merge_duplicate_customers


def merged(spark, customers, contacts, **options):
    tables = {
        "customers": spark.createDataFrame([(c, "A", "B") for c in customers], "customer_id long, first_name string, last_name string"),
        "customer_contacts": spark.createDataFrame(
            [(i, *c) for i, c in enumerate(contacts)], "contact_id long, customer_id long, kind string, contact string"),
    }
    return {r["customer_id"]: (r["kept_id"], r["registrations"]) for r in merge_duplicate_customers(tables, **options).collect()}


def test_spellings_of_a_phone_and_an_email_are_equal(spark):
    got = merged(spark, range(1, 9), [
        (1, "phone", "+999 00 012 3456"), (2, "phone", "(999) 00-0123456"), (3, "phone", "999000123457"),
        (4, "email", " Bo@Mail.example "), (5, "email", "bo@mail.EXAMPLE"), (6, "email", "bo @mail.example"),
        (7, "fax", "1"), (8, "fax", "1")])
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 2), 5: (4, 2), 6: (6, 1), 7: (7, 1), 8: (8, 1)}


def test_nothing_is_no_contact(spark):
    got = merged(spark, [1, 2, 3, 4], [
        (1, "phone", "none"), (2, "phone", "-"), (1, "email", "  "), (2, "email", ""), (3, "phone", None), (4, "phone", None)])
    assert got == {c: (c, 1) for c in (1, 2, 3, 4)}
    # The digits of a phone are no email.
    assert merged(spark, [1, 2], [(1, "phone", "77"), (2, "email", "77")]) == {1: (1, 1), 2: (2, 1)}


def test_a_long_chain_is_one_person(spark):
    people = [*range(500, 300, -1)]
    links = [(c, "phone", f"{at}") for at, pair in enumerate(zip(people, people[1:], strict=False)) for c in pair]
    assert merged(spark, people, links) == {c: (301, 200) for c in people}


@pytest.mark.parametrize("holders, linked", [(3, True), (4, False)])
def test_contacts_of_many_customers_link_nobody(spark, holders, linked):
    contacts = [(c, "phone", "555") for c in range(1, holders + 1)]
    # Repeats and customers who don't exist are not counted.
    contacts += [(1, "phone", "5-55"), (900, "phone", "555"), (901, "phone", "555")]
    got = merged(spark, range(1, holders + 1), contacts, max_holders=3)
    assert got == {c: (1, holders) if linked else (c, 1) for c in range(1, holders + 1)}


def test_no_contacts(spark):
    assert merged(spark, [5], []) == {5: (5, 1)}
