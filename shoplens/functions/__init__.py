"""Column expressions shared by the operators: text cleaning, strict parsing,
time labels, counter keys and the popularity scores."""
