"""Label lookup tables and the expressions that apply them.

The three tables below must hold exactly these labels for the cleaned data to
come out right; each is written as result -> input labels, inputs compared
with exact case and no trimming.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crash contributing factors (five vehicle slots), 61 input labels.
# Applied once: a result is never looked up again, so 'Illnes' ends at 'Illness'.
_CRASH_FACTOR_TABLE = {
    "Cell Phone (Hand-Held)": ["Cell Phone (hand-Held)", "Cell Phone (hand-held)"],
    "Cell Phone (Hands-Free)": ["Cell Phone (hands-free)"],
    "Cell Phone Use": ["Cell Phone (Hand-Held)", "Cell Phone (Hands-Free)", "Texting"],
    "Driver Distraction": ["Driver Inattention/Distraction", "Outside Car Distraction", "Passenger Distraction"],
    "Driver Impairment": [
        "Alcohol Involvement",
        "Drugs (Illegal)",
        "Fatigued/Drowsy",
        "Fell Asleep",
        "Illness",
        "Lost Consciousness",
        "Physical Disability",
        "Prescription Medication",
    ],
    "Driver Skill Issues": [
        "Backing Unsafely",
        "Driver Inexperience",
        "Failure to Keep Right",
        "Failure to Yield Right-of-Way",
        "Passing or Lane Usage Improper",
        "Turning Improperly",
    ],
    "Drugs (Illegal)": ["Drugs (illegal)"],
    "Electronic Device Distraction": [
        "Listening/Using Headphones",
        "Other Electronic Device",
        "Using On Board Navigation Device",
    ],
    "Environmental Conditions": [
        "Animals Action",
        "Glare",
        "Lane Marking Improper/Inadequate",
        "Obstruction/Debris",
        "Pavement Defective",
        "Pavement Slippery",
        "Shoulders Defective/Improper",
        "Traffic Control Device Improper/Non-Working",
        "View Obstructed/Limited",
    ],
    "Illness": ["Illnes"],
    "Other/Unspecified": ["1", "80", "Driverless/Runaway Vehicle", "Vehicle Vandalism"],
    "Oversized Vehicle": ["Oversized Vehicle"],
    "Pedestrian/Bicyclist Error": ["Pedestrian/Bicyclist/Other Pedestrian Error/Confusion"],
    "Reaction to Other Vehicle": ["Reaction to Other Uninvolved Vehicle", "Reaction to Uninvolved Vehicle"],
    "Unsafe Driving Behavior": [
        "Aggressive Driving/Road Rage",
        "Eating or Drinking",
        "Following Too Closely",
        "Passing Too Closely",
        "Traffic Control Disregarded",
        "Unsafe Lane Changing",
        "Unsafe Speed",
    ],
    "Vehicle Defects": [
        "Accelerator Defective",
        "Brakes Defective",
        "Headlights Defective",
        "Other Lighting Defects",
        "Steering Failure",
        "Tinted Windows",
        "Tire Failure/Inadequate",
        "Tow Hitch Defective",
        "Windshield Inadequate",
    ],
}

# Person contributing factors (two slots), 54 input labels in 7 groups.
# Anything not listed, 'Unspecified' and 'Illnes' included, maps to nothing.
_PERSON_FACTOR_TABLE = {
    "Distraction": [
        "Cell Phone (hand-Held)",
        "Cell Phone (hands-free)",
        "Driver Inattention/Distraction",
        "Eating or Drinking",
        "Listening/Using Headphones",
        "Other Electronic Device",
        "Outside Car Distraction",
        "Passenger Distraction",
        "Texting",
        "Using On Board Navigation Device",
    ],
    "Driver Violation": [
        "Aggressive Driving/Road Rage",
        "Backing Unsafely",
        "Driver Inexperience",
        "Failure to Keep Right",
        "Failure to Yield Right-of-Way",
        "Following Too Closely",
        "Passing Too Closely",
        "Passing or Lane Usage Improper",
        "Traffic Control Disregarded",
        "Turning Improperly",
        "Unsafe Lane Changing",
        "Unsafe Speed",
    ],
    "Environment": [
        "Animals Action",
        "Glare",
        "Lane Marking Improper/Inadequate",
        "Obstruction/Debris",
        "Other Lighting Defects",
        "Pavement Defective",
        "Pavement Slippery",
        "Shoulders Defective/Improper",
        "Traffic Control Device Improper/Non-Working",
        "View Obstructed/Limited",
    ],
    "Impairment/Health": [
        "Alcohol Involvement",
        "Drugs (illegal)",
        "Fatigued/Drowsy",
        "Fell Asleep",
        "Illness",
        "Lost Consciousness",
        "Physical Disability",
        "Prescription Medication",
    ],
    "Other": ["Driverless/Runaway Vehicle", "Other Vehicular", "Reaction to Uninvolved Vehicle", "Vehicle Vandalism"],
    "Pedestrian/Cyclist Error": ["Pedestrian/Bicyclist/Other Pedestrian Error/Confusion"],
    "Vehicle Defect": [
        "Accelerator Defective",
        "Brakes Defective",
        "Headlights Defective",
        "Oversized Vehicle",
        "Steering Failure",
        "Tinted Windows",
        "Tire Failure/Inadequate",
        "Tow Hitch Defective",
        "Windshield Inadequate",
    ],
}

# Safety equipment, 18 input labels in 10 groups. Unlisted labels become null.
_SAFETY_TABLE = {
    "Air Bag": ["Air Bag Deployed"],
    "Air Bag + Child Restraint": ["Air Bag Deployed/Child Restraint"],
    "Air Bag + Seat Belt": ["Air Bag Deployed/Lap Belt", "Air Bag Deployed/Lap Belt/Harness"],
    "Child Restraint": ["Child Restraint Only"],
    "Helmet": [
        "Helmet (Motorcycle Only)",
        "Helmet Only (In-Line Skater/Bicyclist)",
        "Helmet/Other (In-Line Skater/Bicyclist)",
    ],
    "No Equipment": ["-", "No Equipment"],
    "Other": ["Other"],
    "Protective Gear": ["Pads Only (In-Line Skater/Bicyclist)", "Stoppers Only (In-Line Skater/Bicyclist)"],
    "Seat Belt": ["Harness", "Lap Belt", "Lap Belt & Harness", "Lap Belt/Harness"],
    "Unknown": ["Unknown"],
}

# Display labels of the sex codes.
SEX_LABELS = {"M": "Male", "F": "Female", "U": "Unknown"}


def _invert(table: dict[str, list[str]]) -> dict[str, str]:
    out: dict[str, str] = {}
    for result, inputs in table.items():
        for label in inputs:
            if label in out:
                raise ValueError(f"label {label!r} listed twice")
            out[label] = result
    return out


CRASH_FACTOR_GROUPS = _invert(_CRASH_FACTOR_TABLE)
PERSON_FACTOR_GROUPS = _invert(_PERSON_FACTOR_TABLE)
SAFETY_GROUPS = _invert(_SAFETY_TABLE)


def map_literal(mapping: dict[str, str]) -> Column:
    """A literal ``MAP<STRING, STRING>`` of ``mapping``, folded into the plan as a constant."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(mapping.items()))])


def lookup(col: Column | str, mapping: dict[str, str]) -> Column:
    """The mapped value, or null when the input is null or not listed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(map_literal(mapping), c)


def lookup_or_keep(col: Column | str, mapping: dict[str, str]) -> Column:
    """The mapped value, or the input itself when it is not listed (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(lookup(c, mapping), c)
