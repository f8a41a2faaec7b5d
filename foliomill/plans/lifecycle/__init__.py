"""User lifecycle analytics: archetype transitions, retention and lifetime value."""
