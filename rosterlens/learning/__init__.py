"""Feature preparation, class balancing, training, tuning and evaluation of attrition models."""
