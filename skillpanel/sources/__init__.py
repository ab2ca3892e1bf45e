"""Reading deliveries, landing conformed tables, and panel files on disk."""
