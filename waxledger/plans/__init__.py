"""Full and incremental loads of six text feeds into eight typed tables with validated keys."""
