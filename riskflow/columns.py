"""Column names shared by every job."""

from __future__ import annotations

# Model features in the order the models consume them: elapsed time, the 28
# anonymous features, then the amount.
V_COLUMNS = [f"v{i}" for i in range(1, 29)]
FEATURES = ["time_s", *V_COLUMNS, "amount"]

# Field names of the JSON payload on the transaction topic, in wire order, and
# the column each one feeds.
WIRE_FEATURES = ["Time", *[f"V{i}" for i in range(1, 29)], "Amount"]
WIRE_FIELDS = [*WIRE_FEATURES, "Class"]
WIRE_TO_COLUMN = dict(zip(WIRE_FIELDS, [*FEATURES, "label"]))

MESSAGE_ID = ["msg_partition", "msg_offset"]

# Names of the two classifiers in reports.
LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"

# Risk tiers written to the alert log.
HIGH_RISK = "HIGH RISK"
MEDIUM_RISK = "MEDIUM RISK"
NORMAL = "NORMAL"
