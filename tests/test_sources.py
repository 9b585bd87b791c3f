"""File sources: GeoJSON feature collections and case CSV files written by the test."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from tessera.sources.cases import read_case_csv
from tessera.sources.villages import parse_features, read_geojson_files, require_valid, standardize_features


def _write(path: str, text: str) -> None:
    with open(path, "w") as fh:
        fh.write(text)


def test_geojson_files(spark):
    root = tempfile.mkdtemp(prefix="tessera-geojson-")
    # Made-up village outlines for the test.
    square = [[[96.0, -8.0], [96.1, -8.0], [96.1, -7.9], [96.0, -7.9], [96.0, -8.0]]]
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"nama_kelurahan": "Desa Satu", "id_kelurahan": "1", "luas_ha": 12.5},
         "geometry": {"type": "Polygon", "coordinates": square}},
        {"type": "Feature", "properties": {"nama_kelurahan": "Desa Dua"},
         "geometry": {"type": "MultiPolygon", "coordinates": [square, square]}},
        {"type": "Feature", "properties": {"nama_kelurahan": "Titik"},
         "geometry": {"type": "Point", "coordinates": [96.0, -8.0]}},
    ]}
    _write(os.path.join(root, "desa.geojson"), json.dumps(doc))
    feats = read_geojson_files(spark, os.path.join(root, "*.geojson"))
    parsed = parse_features(feats)
    rows = {r["properties"]["nama_kelurahan"]: r for r in parsed.collect()}
    assert rows["Desa Satu"]["reason"] is None and rows["Desa Dua"]["reason"] is None
    assert rows["Titik"]["reason"] == "unsupported geometry type"
    assert rows["Desa Satu"]["properties"]["luas_ha"] == "12.5"
    std = {r["region_name"]: r for r in standardize_features(parsed, "Negeri Uji").collect()}
    assert len(std["Desa Dua"]["geometry"]) == 2 and std["Desa Dua"]["region_id"] == "Desa Dua"
    assert {r["source_file"] for r in feats.collect()} == {"desa.geojson"}
    with pytest.raises(ValueError):
        require_valid(parsed)


def test_case_csv(spark):
    root = tempfile.mkdtemp(prefix="tessera-cases-csv-")
    # Made-up case counts for the test.
    _write(os.path.join(root, "kasus.csv"),
           "tanggal,kasus,wilayah\n2024-01-02,3,Kota  A\n2024-01-03,unknown,kota a\n2024-13-01,1,Kota A\n")
    clean, quarantine = read_case_csv(spark, os.path.join(root, "kasus.csv"), "tanggal", "kasus", "wilayah")
    rows = sorted(clean.collect(), key=lambda r: r["source_date"])
    assert [r["dengue_cases"] for r in rows] == [3.0, None]
    assert {r["region_name_key"] for r in rows} == {"kota a"}
    assert quarantine.count() == 1
    with pytest.raises(ValueError):
        read_case_csv(spark, os.path.join(root, "kasus.csv"), "date", "kasus")
