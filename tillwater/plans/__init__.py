"""End-to-end jobs run by a scheduler, composed of steps from the other packages."""
