"""Speed enforcement: radars, applicable speed limits and offenders."""
