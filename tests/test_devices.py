"""Tests for the device catalog, using synthetic descriptions with deliberate typos and known ground truth."""

from itertools import product

from hourbook.devices.catalog import CATALOG_TABLE, build_device_catalog
from hourbook.sources.schemas import DEVICES
from tests.support import lines, write_tables

REAL_DEVICES = [
    " ".join(words)
    for words in product(
        ["Nova", "Östra", "星河"], ["Phone", "Tablet"], ["8", "9", "9+"]
    )
]


def device_name_variants(device: str) -> list[str]:
    return [
        device.upper(),
        f"  {device.replace(' ', '  ')} ",
        f"📱 {device}",
        f"{device} #a41f",
        f"{device}, work profile",
        f"{device} - cracked screen",
        f"{device} ({'long remark ' * 100})",
    ]


def test_descriptions_resolve_to_canonical_device(spark, tmp_path, warehouse):
    expected = {
        text: device
        for device in REAL_DEVICES
        for text in [device, *device_name_variants(device)]
    }
    expected |= {
        "Nva Phone 8": "Nova Phone 8",
        "nova phoone 9 (spare)": "Nova Phone 9",
        "Ostra Tablet 9+": "Östra Tablet 9+",
        "星河Tablet 8": "星河 Tablet 8",
        "Quill Reader 1": "Quill Reader 1",
    }
    rows = [(1, text) for text in [*expected, *REAL_DEVICES * 3, None, "", " ", "📱"]]
    aliases = build_device_catalog(
        spark, write_tables(tmp_path / "data", {DEVICES: rows}), warehouse.root
    )

    assert dict(aliases.select("description", "device").collect()) == expected
    catalog = spark.read.parquet(warehouse.path(CATALOG_TABLE))
    assert lines(catalog, "device") == sorted([*REAL_DEVICES, "Quill Reader 1"])


def test_resolves_severe_typos_without_merging_distinct_models(spark, tmp_path):
    counts = {
        "Galaxy S21": 50,
        "Galaxy A21": 4,
        "Nova Phone 8": 50,
        "Nova Phone 8 Pro": 2,
        "Nova Phone 8s": 1,
    }
    expected = {name: name for name in counts} | {
        f"Orbit SE ({year})": f"Orbit SE {year}" for year in (2020, 2022)
    }
    expected |= dict.fromkeys(
        ["Nova Phnoe 8", "Nva Phon 8", "Nova Phone 8 cracked screen"], "Nova Phone 8"
    )
    rows = [(1, text) for text in expected for _ in range(counts.get(text, 1))]
    aliases = build_device_catalog(spark, write_tables(tmp_path, {DEVICES: rows}))
    assert dict(aliases.select("description", "device").collect()) == expected


def test_sample_catalog_has_one_entry_per_device(spark, samples):
    assert (
        build_device_catalog(spark, samples["large"])
        .select("device")
        .distinct()
        .count()
        == 480
    )


def test_catalog_is_empty_without_devices(spark, empty_dir):
    assert build_device_catalog(spark, empty_dir).isEmpty()
