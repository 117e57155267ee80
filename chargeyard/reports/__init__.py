"""Reports for operators and managers, computed from warehouse tables."""

STATION_AND_NETWORK = {"station": ["station_id"], "network": []}
