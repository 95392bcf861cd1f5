"""Reading and writing tables: typed inputs, CSV reports, stored results and checkpoints."""
