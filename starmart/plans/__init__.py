"""Jobs that build, refresh, publish and export the mart."""
