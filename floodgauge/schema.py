"""Column names and constants shared across the library.

A *record* summarizes a group of packets from one connection. A *flow* is all records with the same
`FLOW_KEY`; the reverse direction is a separate flow. A *service* is a destination port and protocol
pair. A labelled record belongs to one of two *classes*, DDoS or legitimate.
"""

FLOW_KEY = (
    "source_address",
    "source_port",
    "destination_address",
    "destination_port",
    "protocol",
)
FLOW_KEY_SCHEMA = (
    "source_address string, source_port bigint, destination_address string, "
    "destination_port bigint, protocol string"
)
SERVICE_KEY = ("destination_port", "protocol")
PROTOCOLS = ("tcp", "udp")

DDOS = "DDoS"
LEGIT = "Legit"

# Per-record measure columns and the corresponding per-flow total columns.
MEASURES = ("packets", "bytes", "duration")
TOTALS = tuple(f"total_{measure}" for measure in MEASURES)

# The six numeric features used by the detector.
RECORD_VARIABLES = ("packets", "bytes", "rate", "byte_rate")
FLOW_VARIABLES = ("flow_rate", "flow_byte_rate")
FEATURES = RECORD_VARIABLES + FLOW_VARIABLES
