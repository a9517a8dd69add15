"""Multi-step jobs that load and maintain the trips table. Each is safe to rerun after an interruption at any point."""
