"""Names and values shared by all jobs."""

from __future__ import annotations

# A measurement table is identified by these three ids.
KEY = ["project_id", "dataset_id", "table_id"]

# Rule set used when a table is not catalogued or its catalogue entry names none.
DEFAULT_RULE_SET = "rate_1s"

# Expected sampling interval, in seconds, of the line channels for each rule set.
RULE_SET_INTERVAL_S = {"rate_1s": 1.0, "rate_10s": 10.0, "rate_60s": 60.0}

# Dashboard naming: the title prefix (ending in one space) and the archive file suffix.
TITLE_PREFIX = "SW Grid Base Line - VT&D - Bus B "
DASH_SUFFIX = "_SW_Grid_Base_Line_VTND_Bus_B.json"

# Text in a panel query that stands for the dataset id.
PLACEHOLDER = "dataset_id_place_holder"

# Template used by the dashboard job unless another is named.
DEFAULT_TEMPLATE = "bus_b_baseline.json"

# The standard channel catalogue (rule set rate_1s), in count-column order: channel name and minimum samples per
# hour (None: counted but not gated). Used when no channel_rules table is given.
DEFAULT_RULES = [
    ("DT1-B_VAB", 3000), ("DT1-B_VBC", 3000), ("DT1-B_VCA", 3000),
    ("DT2-B_VAB", 3000), ("DT2-B_VBC", 3000), ("DT2-B_VCA", 3000),
    ("DT3-B_VAB", 3000), ("DT3-B_VBC", 3000), ("DT3-B_VCA", 3000),
    ("GVEA-B_VAB", 3000), ("GVEA-B_VBC", 3000), ("GVEA-B_VCA", 3000),
    ("G3-B_VAB", 3000), ("G3-B_VBC", 3000), ("G3-B_VCA", 3000),
    ("G5-B_VAB", 3000), ("G5-B_VBC", 3000), ("G5-B_VCA", 3000),
    ("GVEA-B_Frequency", 3000),
    ("DT1-B_IA", 3000), ("DT1-B_IB", 3000), ("DT1-B_IC", 3000),
    ("DT2-B_IA", 3000), ("DT2-B_IB", 3000), ("DT2-B_IC", 3000),
    ("DT3-B_IA", 3000), ("DT3-B_IB", 3000), ("DT3-B_IC", 3000),
    ("GVEA-B_IA", 3000), ("GVEA-B_IB", 3000), ("GVEA-B_IC", 3000),
    ("G3-B_IA", 3000), ("G3-B_IB", 3000), ("G3-B_IC", 3000),
    ("G5-B_IA", 3000), ("G5-B_IB", 3000), ("G5-B_IC", 3000),
    ("DT1-B_VA_A", 800), ("DT1-B_VA_C", 800),
    ("DT2-B_VA_A", 800), ("DT2-B_VA_C", 800),
    ("DT3-B_VA_A", 800), ("DT3-B_VA_C", 800),
    ("DT1-B_W_Total", 800), ("DT2-B_W_Total", 800),
    ("DT3-B_W_Total", None),
]

# Channel-name suffixes of the line-voltage and phase-current channels, whose sampling rate
# identifies a logger's rule set.
LINE_CHANNEL_SUFFIXES = ["_VAB", "_VBC", "_VCA", "_IA", "_IB", "_IC"]

# Dash characters that loggers sometimes send instead of '-': U+2010 to U+2015 and U+2212.
DASH_LOOKALIKES = "‐‑‒–—―−"
