from liftscope.cli import main

main()
