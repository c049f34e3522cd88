"""End-to-end plans: the panel over all inputs, the loads and the warehouse they publish to."""
