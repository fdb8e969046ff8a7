"""The continuous form of the fact load: sales files arriving as a stream."""
