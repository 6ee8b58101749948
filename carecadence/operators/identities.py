"""People registered under several patient ids.

Two records are one person if they share the birth date and also an e-mail address or a phone number, and
matches carry on from record to record. Each shared contact links its holders to the smallest id among
them, so a contact with many holders costs one link each; groups are then found over these links alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.operators.skew import splittable_join
from carecadence.settings import materialize

UNKNOWN_BIRTH_DATE = "1900-01-01"
PHONE_DIGITS = 9  # without country code


def shared_contacts(patients: DataFrame) -> DataFrame:
    """Links (a, b) from every holder of a contact to the smallest id among its holders. Blank e-mail
    addresses, short phone numbers and placeholder birth dates match nothing."""
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    contacts = F.array(
        F.when(email != "", F.concat(F.lit("email "), email)),
        F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS)))),
    )
    born = patients.filter(F.col("date_of_birth") != F.lit(UNKNOWN_BIRTH_DATE).cast("date"))
    held = born.select("patient_id", "date_of_birth", F.explode(contacts).alias("contact")).filter("contact IS NOT NULL")
    contact = ["date_of_birth", "contact"]
    shared = held.groupBy(*contact).agg(F.min("patient_id").alias("b"), F.max("patient_id").alias("last")).filter("b < last")
    links = splittable_join(held, shared.drop("last"), contact).select(F.col("patient_id").alias("a"), "b")
    return links.filter("a <> b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """For each id that ``links`` (a, b) name, the smallest id it is connected to: id, smallest.

    In every pass the two ends of a link, and the ids they point to so far, take over the smaller pointer;
    then each id moves on to where its pointer points. Long chains thus halve instead of shrinking by one.
    """
    links = materialize(links)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    groups = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("smallest")))
    before = None
    while True:
        # Pointers only fall, so an unchanged sum means that none did.
        total = groups.agg(F.sum(F.col("smallest").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return groups
        before = total
        ends = both.join(groups.toDF("a", "own"), "a").join(groups.toDF("b", "smallest"), "b")
        offers = ends.select(F.explode(F.array("a", "own")).alias("id"), "smallest").unionByName(groups)
        offers = offers.groupBy("id").agg(F.min("smallest").alias("next"))
        onward = offers.toDF("next", "smallest")
        groups = materialize(offers.join(onward, "next").select("id", "smallest"))


def patient_identity_groups(patients: DataFrame) -> DataFrame:
    """For each patient id the person's smallest id and number of ids."""
    ids = patients.select("patient_id").distinct()
    groups = linked_groups(shared_contacts(patients)).toDF("patient_id", "person_id")
    sizes = groups.groupBy("person_id").agg(F.count("*").alias("ids_of_person"))
    known = groups.join(sizes, "person_id")
    return ids.join(known, "patient_id", "left").select(
        "patient_id", F.coalesce("person_id", "patient_id").alias("person_id"), F.coalesce("ids_of_person", F.lit(1)).alias("ids_of_person")
    )
