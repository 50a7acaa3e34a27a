"""Reports on feeds, prices, orders and spikes, implemented as DataFrame transformations."""
