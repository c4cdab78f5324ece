"""Jobs that build and maintain the warehouse: loads, layout, validation and merges."""
