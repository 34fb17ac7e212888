"""Default balance model and site lists for Great Britain's transmission system.

Used when no model or site list tables are provided. Item ids come from the gas feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasledger.operators.models import Component, declare_model
from gasledger.operators.reconcile import CLOSING_LINEPACK, OPENING_LINEPACK
from gasledger.operators.report import ENTRY_TOTAL
from gasledger.sources.schemas import SCHEMAS

# List name -> item id -> label. A site without a label takes its name from the catalogue.
REPORTED_SITES: dict[str, dict[str, str | None]] = {
    "UKCS production": {
        "PUBOB407": "Easington - Dimlington",
        "PUBOB401": "Easington - West Sole",
        "PUBOB377": "Bacton - Perenco",
        "PUBOB383": "Bacton - Shell",
        "PUBOB380": "Bacton - Tullow",
        "PUBOB1826": "Barrow",
        "PUBOB428": "St Fergus - Mobil",
        "PUBOB431": "St Fergus - Shell",
        "PUBOB434": "St Fergus - NSMP",
        "PUBOB437": "Teesside - CATS",
        "PUBOB440": "Teesside - PX",
    },
    "Other entry sites": {
        "PUBOB19003": "Murrow",
        "PUBOB389": "Bacton Seal",
        "PUBOB395": "Burton Point",
        "PUBOB443": "Theddlethorpe",
        "PUBOBJ2252": "Saltfleetby",
        "PUBOBJ2856": "Glentham Biomethane",
    },
    "LNG": {
        "PUBOB3480": "South Hook",
        "PUBOB3564": "Dragon",
        "PUBOB371": "Grain NTS1",
        "PUBOB3473": "Grain NTS2",
    },
    "Storage withdrawal": {
        **{f"PUBOBJ{number}": None for number in range(2413, 2423)},
        "PUBOBJ2415": "Isle of Grain (LNG)",
    },
    "Storage injection": {
        "PUBOBJ2401": "INF_HumblyGrove",
        "PUBOBJ2402": "INF_Hornsea",
        "PUBOBJ2404": "INF_Rough",
        "PUBOBJ2405": "INF_HatfieldMoor",
        "PUBOBJ2406": "INF_HolehouseFarm",
        "PUBOBJ2407": "INF_Aldbrough",
        "PUBOBJ2408": "INF_Holford",
        "PUBOBJ2409": "INF_HillTop",
        "PUBOBJ2410": "INF_Stublach",
    },
    "Interconnector exports": {
        "PUBOB2038": "IUK",
        "PUBOBJ1307": "BBL",
        "PUBOB2039": "Moffat",
    },
}
UNREPORTED_SITES: dict[str, dict[str, str | None]] = {
    "Norway (Langeled)": {"PUBOB452": "Langeled"},
    OPENING_LINEPACK: {"PUBOB693": None},
    CLOSING_LINEPACK: {"PUBOB694": None},
}

# There is no import component for the interconnectors. Their series are exports, which are
# already included in the export total.
COMPONENTS = (
    Component(
        ENTRY_TOTAL,
        "supply",
        ["PUBOBJ627"],
        fallback=[
            *REPORTED_SITES["UKCS production"],
            *UNREPORTED_SITES["Norway (Langeled)"],
        ],
    ),
    Component("LNG", "supply", ["PUBOBJ337"], fallback=[*REPORTED_SITES["LNG"]]),
    Component("Storage withdrawal", "supply", [*REPORTED_SITES["Storage withdrawal"]]),
    Component("Residential/commercial", "demand", ["PUBOBJ1015"]),
    Component("Industrial (NTS-connected)", "demand", ["PUBOBJ1018"]),
    Component("Power generation", "demand", ["PUBOBJ1017"]),
    Component("Storage injection", "demand", ["PUBOBJ1016"]),
    Component("Interconnector exports", "demand", ["PUBOBJ1020"]),
    Component("Shrinkage", "demand", ["PUBOB289"]),
)


def default_model(spark: SparkSession) -> DataFrame:
    return declare_model(spark, COMPONENTS)


def default_site_lists(spark: SparkSession) -> DataFrame:
    rows = [
        (list_name, item_id, label, list_name in REPORTED_SITES)
        for list_name, sites in (REPORTED_SITES | UNREPORTED_SITES).items()
        for item_id, label in sites.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["site_lists"])
