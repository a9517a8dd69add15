"""The trip report, its panels, and further analyses of demand, fares and zones."""
