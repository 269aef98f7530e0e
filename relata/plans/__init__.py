"""Reports and derived tables of the club and the shop."""
