"""Spelling variants of names; all names are made up for the test."""

from __future__ import annotations

from contrail.operators.names import name_variants


def test_variants_are_joined_and_different_towns_kept_apart(spark):
    rows = [
        ("city", "CO", "Port Rinton, CO", 900), ("city", "CO", "PORT  RINTON, CO ", 12), ("city", "CO", "Port Ríntón CO", 3), ("city", "CO", "Port Rniton, CO", 2),
        ("city", "CO", "Port Rintn, CO", 40), ("city", "CO", "Port Ritn, CO", 1), ("city", "CO", "Port Ranton, CO", 700), ("city", "UT", "Port Rintom, UT", 1),
        ("city", "CO", " ", 50), ("city", "CO", None, 5), ("city", None, "Ems", 100), ("city", None, "Elms", 1), ("carrier", "", "Kestrel Air", 1), ("carrier", "", "Kestrel-Air", 1),
    ]
    found = {(r.Area, r.Name): (r.SettledName, r.IsVariant) for r in name_variants(spark.createDataFrame(rows, "Kind string, Area string, Name string, Rows long")).collect()}
    town = "Port Rinton, CO"
    assert found == {
        ("CO", town): (town, False), ("CO", "PORT  RINTON, CO "): (town, True), ("CO", "Port Ríntón CO"): (town, True), ("CO", "Port Rniton, CO"): (town, True),
        ("CO", "Port Rintn, CO"): (town, True), ("CO", "Port Ritn, CO"): (town, True), ("CO", "Port Ranton, CO"): ("Port Ranton, CO", False),
        ("UT", "Port Rintom, UT"): ("Port Rintom, UT", False), ("", "Ems"): ("Ems", False), ("", "Elms"): ("Elms", False),
        ("", "Kestrel Air"): ("Kestrel-Air", True), ("", "Kestrel-Air"): ("Kestrel-Air", False),
    }
    assert name_variants(spark.createDataFrame([], "Kind string, Area string, Name string, Rows long")).count() == 0
