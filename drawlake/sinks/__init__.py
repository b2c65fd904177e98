"""Writers for date-partitioned lake directories and keyed tables."""
